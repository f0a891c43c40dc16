"""Tests that nearest-neighbour search within a cell is exact while pruning most distance computations."""

import tracemalloc

import numpy as np
import pyarrow as pa

from sillon.operators import cell_search

AXES = list("abcde")


def make_points_table(points, **extra_columns):
    constant_columns = {"province": "P", "culture": "C", **extra_columns}
    ids = np.arange(len(points))
    fields = {name: [value] * len(points) for name, value in constant_columns.items()}
    return pa.table({"row_id": ids, "plot": ids, **dict(zip(AXES, points.T)), **fields})


def test_grid_prunes_most_pairs_without_missing_neighbours(monkeypatch):
    rng = np.random.default_rng(0)
    cases = rng.integers(20, size=(20_000, 5)) / 20
    plots = rng.integers(-2, 22, size=(200, 5)) / 20
    pair_counts = []
    original_fn = cell_search._BoundingBox._added
    monkeypatch.setattr(
        cell_search._BoundingBox,
        "_added",
        lambda box, total, terms: pair_counts.append(total.size)
        or original_fn(box, total, terms),
    )
    query_table = make_points_table(
        plots, radius=np.inf, measurable=True, same_province=True, same_crop=True
    )
    result = cell_search.CellSearch(AXES, {}, {}, "label", 25, 1.0).run(
        query_table, make_points_table(cases, label=1)
    )

    for plot, neighbours in zip(plots, result["neighbours"].to_pylist()):
        distances = np.rint(np.abs(cases - plot).sum(axis=1) * 1e9)
        assert [neighbour["row_id"] for neighbour in neighbours] == np.argsort(
            distances, kind="stable"
        )[:25].tolist()
    assert sum(pair_counts) < 800 * len(plots)


def test_large_cell_search_has_bounded_peak_memory():
    cases = np.random.default_rng(0).random((100_000, len(AXES)))
    query_table = make_points_table(
        cases[:50], radius=np.inf, measurable=True, same_province=True, same_crop=True
    )
    reference_table = make_points_table(cases, label=1)
    tracemalloc.start()
    result = cell_search.CellSearch(AXES, {}, {}, "label", 25, 1.0).run(
        query_table, reference_table
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [
        neighbours[0]["row_id"] for neighbours in result["neighbours"].to_pylist()
    ] == list(range(50))
    assert peak < 4.5 * cases.nbytes
