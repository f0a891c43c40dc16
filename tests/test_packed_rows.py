"""Packed training rows produce the same fit as the source DataFrame, without rescanning it."""

import pytest

from sillon import runtime
from sillon.domain import MODELS
from sillon.operators import learners, packed_rows, tree_growth
from sillon.operators.learners import HoldOut, TrainingSettings
from sillon.sources.tables import read_harvests
from tests.builders import make_harvests, collect_rows, write_tables

TINY_TRAINING_SETTINGS = TrainingSettings(tree_depth=2, forest_trees=2, forest_depth=2)


@pytest.fixture(scope="module")
def survey(spark, tmp_path_factory):
    """Return survey data with duplicate, missing and nearly equal values."""
    rows = [
        {
            "bonne_recolte": int(i % 7 < i % 5),
            "province": [None, "", "Nord", "Sud", "Sud"][i % 5],
            "altitude_m": None if i % 11 == 0 else 1000.0 + i % 7,
            "pluviometrie_mm": 800 + i // 3 * 1e-6,
            "temperature_moy_c": None,
            "nb_menages": i**2 % 97,
        }
        for i in range(2000)
    ]
    return read_harvests(
        spark,
        write_tables(tmp_path_factory.mktemp("survey"), harvests=make_harvests(rows)),
    )


@pytest.fixture
def passes(survey, monkeypatch):
    """Record the input columns of each mapInArrow call."""
    input_columns = []
    map_in_arrow = type(survey).mapInArrow
    monkeypatch.setattr(
        type(survey),
        "mapInArrow",
        lambda df, *args: input_columns.append(df.columns) or map_in_arrow(df, *args),
    )
    return input_columns


def test_rows_are_packed_once_for_all_models(survey, passes):
    learners.fit_models(HoldOut.for_training(survey), MODELS, TINY_TRAINING_SETTINGS)
    assert sum("province" in columns for columns in passes) == 1


def test_encoder_fit_on_value_counts_matches_fit_on_rows(survey):
    data = HoldOut.for_training(survey)
    actual = data.encoder
    expected = HoldOut(data.rows).encoder
    assert (actual.n_rows, actual.n_good) == (expected.n_rows, expected.n_good)
    assert (actual.fills, actual.levels) == (expected.fills, expected.levels)
    for name, scaling in expected.scaling.items():
        assert actual.scaling[name] == pytest.approx(scaling, rel=1e-9)


def test_large_file_is_repartitioned_without_splitting_blocks(
    spark, survey, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(packed_rows, "MIN_TASK_ROWS", 1)
    with runtime.setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "10"):
        packed = HoldOut.for_training(survey).packed
    counts_df = packed.tally(["saison"]).selectExpr(
        "spark_partition_id() AS task", packed_rows.COPIES_COLUMN
    )
    sizes = [
        size
        for _, size in counts_df.groupBy("task")
        .sum(packed_rows.COPIES_COLUMN)
        .collect()
    ]
    assert (sum(sizes), packed.blocks.count()) == (1600, 160)
    assert max(sizes) <= 100


@pytest.mark.parametrize(("depth", "n_nodes"), [(0, 1), (1, 3)])
def test_root_counts_and_split_are_computed_in_one_pass(survey, passes, depth, n_nodes):
    data = HoldOut.for_training(survey)
    nodes = collect_rows(learners.fit_tree(data, depth, 256).nodes, "node_path")
    assert (len(nodes), nodes[0]["n_samples"], nodes[0]["n_good"]) == (
        n_nodes,
        1600,
        data.encoder.n_good,
    )
    assert sum("codes" in columns for columns in passes) == 1


def test_partition_count_scales_with_rows_in_deep_branches(survey, monkeypatch):
    data = HoldOut.for_training(survey)
    expected = collect_rows(learners.fit_tree(data, 3, 256).nodes, "node_path")
    n_rows = sum(
        node["n_samples"]
        for node in expected
        if len(node["node_path"]) == 1 and not node["is_leaf"]
    )
    counts, original = [], type(survey).repartition
    monkeypatch.setattr(
        type(survey),
        "repartition",
        lambda df, *args: counts.append(args[0]) or original(df, *args),
    )
    monkeypatch.setattr(tree_growth, "BRANCH_DEPTH", 1)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 20)
    assert collect_rows(learners.fit_tree(data, 3, 256).nodes, "node_path") == expected
    assert 20 * min(counts) >= n_rows > 0


def test_predict_reads_source_files_instead_of_a_materialized_copy(survey):
    data = HoldOut.for_training(survey)
    scored_df = learners.predict(data, learners.fit_tree(data, 2, 256))
    assert scored_df.inputFiles() == survey.inputFiles()
    leaves = (
        scored_df.filter("split = 'train'")
        .groupBy("probability")
        .avg("bonne_recolte")
        .collect()
    )
    assert len(leaves) > 1 and all(
        probability == pytest.approx(positive_rate)
        for probability, positive_rate in leaves
    )
