"""Tests for tree training on binned rows: node counts, split selection and number of scans."""

import numpy as np
import pytest

from sillon.domain import FOREST, TREE
from sillon.operators import learners, tree_growth
from sillon.operators.learners import HoldOut, TrainingSettings
from sillon.operators.split_counts import (
    NODE_DTYPE,
    OPEN,
    Block,
    SplitSearch,
    replace_nodes,
)
from sillon.sources.tables import read_harvests


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return HoldOut.for_training(read_harvests(spark, small_dir))


def test_every_split_minimizes_impurity_on_the_bootstrap_sample():
    rng, n_rows = np.random.default_rng(0), 20_000
    codes = rng.integers(4, size=(n_rows, 2), dtype=np.uint8)
    labels = (
        rng.random(n_rows) < (codes[:, 0] + 3 * (codes[:, 1] == 2) + 1) / 8
    ).astype(np.uint8)
    block = Block(
        2 * codes.T + labels, rng.integers(2**32, size=n_rows, dtype=np.uint32)
    )
    splits = np.array(
        [(0, 0, low, 4) for low in (1, 2, 3)]
        + [(low, 1, low, low + 1) for low in (1, 2, 3)]
    )
    search = SplitSearch(
        np.array([4, 4]),
        *splits.T,
        n_features=4,
        n_tried=4,
        depth=3,
        bootstrap=True,
        seed=42,
    )
    weights = search.draw(7, block)
    assert (weights.mean(), (weights > 0).mean()) == pytest.approx(
        (1, 1 - 1 / np.e), abs=0.02
    )

    rows_by_node = {1: np.arange(n_rows).repeat(weights)}
    tree = np.array(
        [(7, 1, OPEN, weights.sum(), labels[rows_by_node[1]].sum())], NODE_DTYPE
    )
    while len(open_nodes := tree[tree["test"] == OPEN]):
        tree = replace_nodes(
            tree, OPEN, search.split(open_nodes, search.count(tree, block)[1])
        )
    for _, node_id, split_id, n_samples, n_good in tree.tolist():
        idx = rows_by_node[node_id]
        assert (n_samples, n_good) == (len(idx), labels[idx].sum())
        if split_id >= 0:
            masks = [
                (low <= codes[idx, column]) & (codes[idx, column] < high)
                for _, column, low, high in splits
            ]
            impurities = [
                sum(
                    labels[idx[side]].var() * side.sum()
                    for side in (m, ~m)
                    if side.any()
                )
                for m in masks
            ]
            assert impurities[split_id] == pytest.approx(min(impurities), rel=1e-12)
            rows_by_node |= {
                2 * node_id: idx[~masks[split_id]],
                2 * node_id + 1: idx[masks[split_id]],
            }


def test_value_counts_are_computed_once_for_all_bin_settings(data, monkeypatch):
    calls, long_values = [], tree_growth.long_values
    monkeypatch.setattr(
        tree_growth,
        "long_values",
        lambda *args: calls.append(args) or long_values(*args),
    )
    settings = TrainingSettings(tree_depth=1, forest_trees=2, forest_depth=1)
    learners.fit_models(HoldOut(data.rows), [TREE, FOREST], settings)
    assert len(calls) == 1
