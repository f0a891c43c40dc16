"""Tests for evaluation metrics and curves against known expected values."""

import numpy as np
import pyarrow as pa
import pytest
from sillon.domain import LABEL, MODELS, PROBABILITY_COLUMNS, TREE
from sillon.operators import evaluation
from tests.builders import collect_rows

# (score, negative count, positive count) for each of the seven leaves of a small tree.
LEAVES = [
    (1.0, 0, 110),
    (0.9, 5, 74),
    (0.8, 3, 8),
    (0.7, 7, 84),
    (0.6, 0, 2),
    (0.4, 5, 15),
    (0.2, 1, 2),
]


def make_scored_df(spark, score_counts):
    """Build a labelled DataFrame with identical scores for all three models."""
    pairs = [
        (score, label)
        for score, n_neg, n_pos in score_counts
        for label in [0] * n_neg + [1] * n_pos
    ]
    scores, labels = zip(*pairs)
    return spark.createDataFrame(
        pa.table({LABEL: labels, **dict.fromkeys(PROBABILITY_COLUMNS, scores)})
    )


def collect_tree_rows(df, *order_by):
    return [row for row in collect_rows(df, *order_by) if row["model_key"] == TREE]


@pytest.mark.parametrize(
    ("tn", "fp", "fn", "tp", "accuracy", "macro_f1", "weighted_f1"),
    [
        (6, 15, 17, 278, 0.898734177, 0.609152752, 0.900863452),
        (0, 21, 1, 294, 0.930379747, 0.481967213, 0.899875493),
        (3, 18, 1, 294, 0.939873418, 0.604349259, 0.920272350),
    ],
)
def test_classification_report(spark, tn, fp, fn, tp, accuracy, macro_f1, weighted_f1):
    counts = evaluation.confusion_counts(
        make_scored_df(spark, [(0.5, tn, fn), (0.51, fp, tp)])
    )
    report = {
        row["classe"]: row
        for row in collect_tree_rows(evaluation.classification_report(counts))
    }
    assert report["Moyenne macro"]["f1_score"] == pytest.approx(macro_f1, abs=1e-9)
    assert report["Moyenne ponderee"]["f1_score"] == pytest.approx(
        weighted_f1, abs=1e-9
    )
    assert report["Moyenne ponderee"]["recall_score"] == pytest.approx(
        accuracy, abs=1e-9
    )


def test_default_threshold_is_exclusive_and_explicit_threshold_is_inclusive(spark):
    scored_df = make_scored_df(spark, [(0.5, 0, 4)])
    assert (
        collect_tree_rows(evaluation.confusion_counts(scored_df))[0]["false_negatives"]
        == 4
    )
    assert (
        collect_tree_rows(evaluation.metrics_by_threshold(scored_df, [50]))[0][
            "true_positives"
        ]
        == 4
    )


def test_auc_counts_ties_as_half_and_leaderboard_order_is_stable(spark):
    leaderboard = collect_rows(
        evaluation.leaderboard(evaluation.model_metrics(make_scored_df(spark, LEAVES))),
        "rank_no",
    )
    assert [row["auc"] for row in leaderboard] == pytest.approx(
        [0.7519774011299435] * 3, abs=1e-15
    )
    assert [(row["model_key"], row["best_accuracy"]) for row in leaderboard] == [
        (key, key == TREE) for key in MODELS
    ]


def test_auc_handles_ties_across_partitions_without_shuffling_by_score(spark):
    metrics = evaluation.model_metrics(make_scored_df(spark, LEAVES).repartition(8))
    u_statistic = sum(
        n_pos * n_neg * ((pos_score > neg_score) + (pos_score == neg_score) / 2)
        for pos_score, _, n_pos in LEAVES
        for neg_score, n_neg, _ in LEAVES
    )
    _, total_neg, total_pos = np.sum(LEAVES, axis=0)
    assert [row["auc"] for row in collect_rows(metrics)] == [
        u_statistic / (total_pos * total_neg)
    ] * len(MODELS)
    plan = metrics._jdf.queryExecution().executedPlan().toString()
    assert not [
        line
        for line in plan.splitlines()
        if "Exchange" in line and "probability#" in line
    ]
