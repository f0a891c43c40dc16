"""Tests for the nearest-neighbour join, using tiny cells to exercise large-history code paths on small data."""

from collections import defaultdict

import numpy as np
import pytest

from sillon.operators import neighbours
from sillon.operators.anchoring import History
from sillon.operators.cells import CELL_KEY_COLUMNS, CellSizes, Subdivision
from sillon.plans import evidence, evidence_sql, predictions, predictions_sql
from sillon.plans.serving import INDEX_DIR_NAME
from sillon.sources.history_index import save_history
from sillon.sources.tables import read_harvests, read_requests
from tests.builders import (
    make_harvests,
    make_requests,
    collect_rows,
    read_parquet_rows,
    write_tables,
)
from tests.compare import assert_matches_sql, connect_duckdb


def find_nearest_cases(spark, data_dir, cell_sizes, radius_factor=1.0):
    history = History(read_harvests(spark, data_dir), cell_sizes)
    return history.nearest_cases(
        read_requests(spark, data_dir), "request_id", radius_factor
    )


def make_random_plots(count, seed):
    rng = np.random.default_rng(seed)
    return [
        {
            "saison": "AB"[rng.integers(2)],
            "annee": int(rng.integers(2015, 2025)),
            "altitude_m": rng.normal(1500, 200),
            "pluviometrie_mm": rng.normal(900, 150),
            "temperature_moy_c": rng.normal(20, 2),
            "superficie_ha": rng.lognormal(),
            "nb_menages": int(rng.integers(10, 200)),
            "utilisation_engrais": int(rng.random() < 0.4),
            "acces_irrigation": int(rng.random() < 0.2),
        }
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def one_block_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("block"),
        harvests=make_harvests(make_random_plots(20_000, 1)),
        plot_requests=make_requests(make_random_plots(200, 2)),
    )


def test_subdivided_search_matches_brute_force_on_edge_cases(spark, awkward_dir):
    neighbours_df = find_nearest_cases(
        spark, awkward_dir, CellSizes(packed_cases=40, max_cases=20, max_plots=30)
    )
    assert_matches_sql(neighbours_df, awkward_dir, evidence_sql.NEAREST_CASES)


def test_search_handles_salt_bucket_without_plots(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        harvests=make_harvests(make_random_plots(40, 3)),
        plot_requests=make_requests(make_random_plots(30, 4)),
    )
    assert_matches_sql(
        find_nearest_cases(spark, data_dir, CellSizes(max_plots=1)),
        data_dir,
        evidence_sql.NEAREST_CASES,
    )


def test_deeply_subdivided_block_matches_brute_force(spark, one_block_dir):
    neighbours_df = find_nearest_cases(spark, one_block_dir, CellSizes(max_cases=256))
    assert_matches_sql(neighbours_df, one_block_dir, evidence_sql.NEAREST_CASES)


@pytest.mark.parametrize(
    "sizes", [CellSizes(), CellSizes(max_cases=256), CellSizes(max_cases=4096)], ids=str
)
def test_approximate_search_prunes_cases_within_distance_and_recall_bounds(
    spark, one_block_dir, sizes
):
    def get_sorted_distances(rows):
        by_request = defaultdict(list)
        for row in rows:
            by_request[row["request_id"]].append(row["distance"])
        return np.sort([by_request[request_id] for request_id in sorted(by_request)])

    neighbours_df = find_nearest_cases(
        spark, one_block_dir, sizes, evidence.APPROX_RADIUS_FACTOR
    )
    approx = get_sorted_distances(collect_rows(neighbours_df))
    exact = get_sorted_distances(
        connect_duckdb(one_block_dir)
        .sql(evidence_sql.NEAREST_CASES)
        .to_arrow_table()
        .to_pylist()
    )
    assert approx.shape == exact.shape
    assert (approx.mean(axis=1) <= 1.10 * exact.mean(axis=1)).mean() >= 0.95
    assert 1 > (approx <= exact[:, -1:]).mean() >= 0.90


def test_saved_index_serves_requests_without_harvests_table(
    spark, awkward_dir, tmp_path
):
    history = History(
        read_harvests(spark, awkward_dir), CellSizes(packed_cases=200, max_cases=50)
    )
    save_history(history, f"{tmp_path}/{INDEX_DIR_NAME}")
    data_dir = write_tables(
        tmp_path,
        models_from=awkward_dir,
        plot_requests=read_parquet_rows(awkward_dir, "plot_requests"),
    )
    assert_matches_sql(
        evidence.supporting_cases(spark, data_dir, data_dir),
        awkward_dir,
        evidence_sql.SUPPORTING_CASES,
    )
    anchored_df = predictions.historical_anchor(spark, data_dir, index_dir=data_dir)
    assert_matches_sql(anchored_df, awkward_dir, predictions_sql.HISTORICAL_ANCHOR)


def test_single_request_reads_only_its_index_partition(spark, tmp_path):
    harvests = [
        {**plot, "culture": crop}
        for crop in ("Maïs", "Riz", "Mil")
        for plot in make_random_plots(30, 5)
    ]
    data_dir = write_tables(
        tmp_path, harvests=make_harvests(harvests), plot_requests=make_requests([{}])
    )
    expected = collect_rows(evidence.nearest_cases(spark, data_dir, k=3), "rank_no")
    index_summary_df = evidence.index_history(spark, data_dir, data_dir, k=3)
    assert sorted(index_summary_df.collect()) == [
        ("Valdorine", crop, 30, 30) for crop in ("Maïs", "Mil", "Riz")
    ]

    unused_paths = [
        tmp_path / "harvests.parquet",
        *tmp_path.glob(f"{INDEX_DIR_NAME}/*/root=[36]1/*.parquet"),
    ]
    for path in unused_paths:
        path.write_text(
            "Deliberately corrupted, so that reading this file fails the test."
        )
    assert len(unused_paths) >= 5 and len(expected) == 3
    assert (
        collect_rows(
            evidence.nearest_cases(spark, data_dir, k=3, index_dir=data_dir), "rank_no"
        )
        == expected
    )
    with pytest.raises(ValueError, match="not for 25 neighbours"):
        evidence.nearest_cases(spark, data_dir, index_dir=data_dir)


def test_global_scope_search_prunes_distant_roots(spark, tmp_path, monkeypatch):
    harvests = [{"culture": f"c{n // 30}", "altitude_m": float(n)} for n in range(3000)]
    requests = [
        {"province": "?", "culture": "?", "altitude_m": altitude}
        for altitude in (-50.0, 1499.5, 1e305)
    ]
    data_dir = write_tables(
        tmp_path,
        harvests=make_harvests(harvests),
        plot_requests=make_requests(requests),
    )
    recorded_visits = []
    original_visit = neighbours.NeighbourIndex._visit
    monkeypatch.setattr(
        neighbours.NeighbourIndex,
        "_visit",
        lambda index, df, radius_factor: recorded_visits.extend(df.collect())
        or original_visit(index, df, radius_factor),
    )
    neighbour_rows = collect_rows(
        evidence.nearest_cases(spark, data_dir), "request_id", "rank_no"
    )
    assert [row["row_id"] for row in neighbour_rows[:25]] == list(range(1, 26))
    assert sorted(row["row_id"] for row in neighbour_rows[25:50]) == list(
        range(1488, 1513)
    )
    assert neighbour_rows[-1]["distance"] == pytest.approx(1e305 / 2999 * 0.75)
    assert sum(row.altitude_m < 1 for row in recorded_visits) <= 6


def test_cells_are_balanced_even_when_most_values_tie(spark):
    points_df = spark.range(20_000).selectExpr(
        "id AS row_id",
        "1L AS root",
        "1L AS node",
        "if(id % 10 > 0, 1D, 0D) AS x",
        "id / 2e5 AS y",
    )
    assigned_df = Subdivision.fit(
        points_df, {"x": 1.0, "y": 0.1}, max_cases=1000
    ).locate(points_df)
    cell_sizes = [
        row["count"] for row in assigned_df.groupBy(*CELL_KEY_COLUMNS).count().collect()
    ]
    assert sum(cell_sizes) == 20_000
    assert max(cell_sizes) < 1500


def test_scope_requires_twelve_labelled_rows(spark, tmp_path):
    def make_block(province, crop, count, label=1):
        return [{"province": province, "culture": crop, "bonne_recolte": label}] * count

    harvests = [
        *make_block("P", "a", 12),
        *make_block("Q", "a", 11),
        *make_block("Q", "a", 5, None),
        *make_block("Q", None, 1),
    ]
    request_keys = [
        ("P", "a"),
        ("Q", "a"),
        ("Q", "b"),
        ("R", "b"),
        (None, "a"),
        ("Q", None),
    ]
    data_dir = write_tables(
        tmp_path,
        harvests=make_harvests(harvests),
        plot_requests=make_requests(
            {"province": p, "culture": c} for p, c in request_keys
        ),
    )
    scopes = collect_rows(evidence.neighbour_scope(spark, data_dir), "request_id")
    assert [(row["scope"], row["scope_rows"]) for row in scopes] == [
        ("province_crop", 12),
        ("crop", 23),
        ("province", 12),
        ("all", 24),
        ("crop", 23),
        ("province", 12),
    ]


def test_missing_history_values_are_imputed_with_median_and_scope_mode(spark, tmp_path):
    in_scope_rows = [
        {"utilisation_engrais": None, "superficie_ha": None},
        {"superficie_ha": 2.5},
        *[{}] * 28,
    ]
    out_of_scope_rows = [{"culture": "Riz", "utilisation_engrais": 0}] * 60
    data_dir = write_tables(
        tmp_path,
        harvests=make_harvests(
            {**row, "altitude_m": None} for row in in_scope_rows + out_of_scope_rows
        ),
        plot_requests=make_requests([{"superficie_ha": 3.0}]),
    )
    neighbour_rows = collect_rows(evidence.nearest_cases(spark, data_dir), "rank_no")
    # The area range is below 1, so area differences are not rescaled; altitude is all null and is skipped.
    assert [row["distance"] for row in neighbour_rows] == [0.175] + [0.35] * 24
    assert [row["row_id"] for row in neighbour_rows] == [2, 1, *range(3, 26)]


def test_history_weight_distance_thresholds_are_inclusive(spark, small_dir, tmp_path):
    requests = [
        {"altitude_m": 1500 + 1e-10},
        {"altitude_m": 1500 + 1e-8},
        {"altitude_m": 1500 + 0.20 / 0.75},
        {"altitude_m": 1500 + 0.201 / 0.75},
        {"utilisation_engrais": 0},
        {"utilisation_engrais": 0, "altitude_m": 1500.001},
        {"altitude_m": None},
    ]
    data_dir = write_tables(
        tmp_path,
        models_from=small_dir,
        harvests=make_harvests([{"bonne_recolte": 0}, {}] * 10),
        plot_requests=make_requests(requests),
    )
    anchored_rows = collect_rows(
        predictions.historical_anchor(spark, data_dir), "request_id"
    )
    assert [row["history_weight"] for row in anchored_rows] == [
        1,
        0.5,
        0.5,
        0.4,
        0.4,
        0.3,
        0.3,
    ]
    for row in anchored_rows:
        weight = row["history_weight"]
        assert (
            row["final_probability"]
            == (1 - weight) * row["model_probability"] + weight * 0.5
        )


def test_skips_merge_for_plots_resolved_in_one_cell(spark, tmp_path, monkeypatch):
    harvests = [
        {**plot, "culture": crop}
        for crop in ("Maïs", "Riz")
        for plot in make_random_plots(60, 6)
    ]
    requests = [*make_random_plots(20, 7), {"province": "?", "culture": "?"}]
    data_dir = write_tables(
        tmp_path,
        harvests=make_harvests(harvests),
        plot_requests=make_requests(requests),
    )
    merged_plots = set()
    original_merge = neighbours.merge_sorted_lists
    monkeypatch.setattr(neighbours, "ROOTS_IN_ONE_PASS", 1)
    monkeypatch.setattr(
        neighbours,
        "merge_sorted_lists",
        lambda df, *args: merged_plots.update(df.selectExpr("hex(plot)").collect())
        or original_merge(df, *args),
    )
    assert_matches_sql(
        find_nearest_cases(spark, data_dir, CellSizes()),
        data_dir,
        evidence_sql.NEAREST_CASES,
    )
    assert len(merged_plots) == 1


def test_skips_merge_when_other_cells_add_no_candidates(
    spark, one_block_dir, monkeypatch
):
    list_counts = []
    original_merge = neighbours.merge_sorted_lists
    monkeypatch.setattr(
        neighbours,
        "merge_sorted_lists",
        lambda df, *args: list_counts.extend(df.groupBy("plot").count().collect())
        or original_merge(df, *args),
    )
    neighbours_df = find_nearest_cases(spark, one_block_dir, CellSizes(max_cases=8192))
    assert_matches_sql(neighbours_df, one_block_dir, evidence_sql.NEAREST_CASES)
    assert 0 < len(list_counts) < 200
    assert min(row["count"] for row in list_counts) > 1


def test_large_blocks_are_indexed_without_full_sort(spark, tmp_path, monkeypatch):
    requests = [*make_random_plots(20, 9), {}, {"altitude_m": None}, {"province": "?"}]
    harvests = [*make_random_plots(15_000, 8), *[{}] * 5000, *[{"culture": "Riz"}] * 30]
    data_dir = write_tables(
        tmp_path,
        harvests=make_harvests(harvests),
        plot_requests=make_requests(requests),
    )
    ranked_counts = []
    original_rank = neighbours.first_rows
    monkeypatch.setattr(
        neighbours,
        "first_rows",
        lambda df, *args: ranked_counts.append(df.count()) or original_rank(df, *args),
    )
    history = History(read_harvests(spark, data_dir), CellSizes(max_cases=4096))
    neighbours_df = history.nearest_cases(read_requests(spark, data_dir), "request_id")
    assert_matches_sql(neighbours_df, data_dir, evidence_sql.NEAREST_CASES)
    assert max(ranked_counts) < 6000
    assert (
        history.index.cells.groupBy(*CELL_KEY_COLUMNS)
        .count()
        .filter("count >= 5000")
        .isEmpty()
    )
