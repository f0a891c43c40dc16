"""Compare models fitted at their default sizes with brute-force reference solvers."""

from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pytest

from sillon import runtime
from sillon.domain import FOREST, LABEL, LOGISTIC, MODELS, TREE
from sillon.operators import learners, splitting
from sillon.operators.learners import HoldOut, TrainingSettings
from sillon.plans import experiments
from sillon.sources.tables import read_harvests
from tests.builders import make_harvests, collect_rows, write_tables
from tests.solvers import fit_predict_greedy_tree, pairwise_auc


@pytest.fixture(scope="module")
def data(spark, medium_dir):
    return HoldOut.for_training(read_harvests(spark, medium_dir))


@pytest.fixture(scope="module")
def models(data):
    return learners.fit_models(data, MODELS, TrainingSettings())


@pytest.fixture(scope="module")
def dense(data):
    """Return dense feature matrices, labels, the training mask and greedy tree predictions in ``row_id`` order."""
    rows = data.rows.toArrow().sort_by("row_id")
    entries = data.encoder.matrix(data.rows, "row_id").toArrow()
    indices = (
        np.searchsorted(rows["row_id"], entries["row_id"]),
        entries["feature_no"].to_numpy(),
    )
    raw, scaled = np.zeros((2, len(rows), len(data.encoder.features)))
    raw[indices], scaled[indices] = entries["tree_value"], entries["logistic_value"]
    labels = rows[LABEL].to_numpy()
    train_mask = rows["split"].to_numpy() == "train"
    greedy_predictions = fit_predict_greedy_tree(
        raw, labels.astype(float), train_mask, depth=8
    )
    return SimpleNamespace(
        raw=raw,
        scaled=scaled,
        labels=labels,
        train=train_mask,
        greedy=greedy_predictions,
    )


def predict_probabilities(data, model):
    predictions = learners.predict(data, model).toArrow().sort_by("row_id")
    assert (
        predictions["predicted"].to_numpy()
        == (predictions["probability"].to_numpy() > 0.5)
    ).all()
    return predictions["probability"].to_numpy()


def test_tree_predicts_leaf_positive_rate_with_loss_close_to_greedy_tree(
    data, models, dense
):
    probabilities = predict_probabilities(data, models[TREE])[dense.train]
    labels = dense.labels[dense.train]
    assert 8 < len(set(probabilities)) <= 16
    for leaf_probability in set(probabilities):
        assert leaf_probability == pytest.approx(
            labels[probabilities == leaf_probability].mean(), abs=1e-12
        )
    greedy_mse = ((dense.greedy[4][dense.train] - labels) ** 2).mean()
    assert ((probabilities - labels) ** 2).mean() <= 1.02 * greedy_mse


def test_forest_holdout_auc_is_comparable_to_logistic_model(data, models, dense):
    def compute_holdout_auc(model_key):
        return pairwise_auc(
            predict_probabilities(data, models[model_key])[~dense.train],
            dense.labels[~dense.train],
        )

    assert sum(models[FOREST].sizes) == 100
    assert compute_holdout_auc(FOREST) >= compute_holdout_auc(LOGISTIC) - 0.03
    assert models[FOREST].influences.sum() == pytest.approx(1)
    assert models[FOREST].influences.min() >= 0


def test_forest_size_sweep_meets_majority_baseline_from_fifty_trees(
    spark, medium_dir, dense
):
    sweep = collect_rows(
        experiments.forest_size_sweep(spark, medium_dir), "n_estimators"
    )
    assert [row["n_estimators"] for row in sweep] == [
        10,
        25,
        50,
        75,
        100,
        150,
        200,
        300,
        400,
        500,
    ]
    assert (
        min(row["test_accuracy"] for row in sweep[2:])
        >= dense.labels[~dense.train].mean() - 0.01
    )


def test_cross_validated_forest_meets_majority_baseline(spark, medium_dir):
    folds = collect_rows(experiments.cross_validation(spark, medium_dir), "fold_no")
    assert [fold["fold_no"] for fold in folds] == [1, 2, 3, 4, 5]
    for fold in folds:
        assert fold["accuracy"] >= fold["n_good"] / fold["n_test"] - 0.01


def test_holdout_rows_do_not_leak_into_encoder(data):
    perturbed_df = data.rows.selectExpr(
        "* EXCEPT (altitude_m, culture)",
        "if(split = 'test', 1e6, altitude_m) AS altitude_m",
        "if(split = 'test', 'unseen', culture) AS culture",
    )
    encoder = HoldOut(perturbed_df).encoder
    assert (encoder.fills, encoder.levels) == (data.encoder.fills, data.encoder.levels)
    assert encoder.scaling["altitude_m"] == pytest.approx(
        data.encoder.scaling["altitude_m"]
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 105, 1: 1471}, {0: 21, 1: 295}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({1: 6}, {1: 2}),
        ({}, {}),
    ],
)
def test_class_quotas_use_largest_remainder_method(sizes, quotas):
    assert splitting.class_quotas(sizes, Fraction(1, 5)) == quotas


def test_stratified_folds_are_contiguous_within_each_class(
    spark, awkward_dir, tmp_path
):
    tiny_dir = write_tables(
        tmp_path, harvests=make_harvests([{"bonne_recolte": 0}] * 3 + [{}] * 7)
    )
    for data_dir in (awkward_dir, tiny_dir):
        rows = collect_rows(
            splitting.stratified_folds(read_harvests(spark, data_dir)), "row_id"
        )
        for label in (0, 1):
            folds = [row["fold_no"] for row in rows if row[LABEL] == label]
            chunks = np.array_split(folds, 5)
            assert folds == [
                fold_no for fold_no, chunk in enumerate(chunks, 1) for _ in chunk
            ]


def test_logistic_model_requires_both_classes(spark, tmp_path):
    data_dir = write_tables(tmp_path, harvests=make_harvests([{}] * 10))
    with pytest.raises(ValueError, match="both good and bad"):
        experiments.logistic_regression(spark, data_dir)


def test_training_partition_size_is_bounded(spark, small_dir, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    df = HoldOut.for_training(read_harvests(spark, small_dir)).rows
    sizes = [
        row["count"]
        for row in collect_rows(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert (
        sum(sizes)
        == read_harvests(spark, small_dir).filter(f"{LABEL} IS NOT NULL").count()
    )
    assert max(sizes) < 150
