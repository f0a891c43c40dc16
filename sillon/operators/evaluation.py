"""Classification metrics. Input rows contain the label and each model's probability."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from sillon.domain import LABEL, MODELS, probability_column
from sillon.functions.labels import model_name, model_order
from sillon.functions.numbers import safe_divide
from sillon.functions.sql import (
    inline_structs,
    columns,
    literal,
    to_aliased_columns,
    named_struct,
)
from sillon.operators.roc import score_tallies, sort_tasks, with_every_model

# The decision thresholds that users can choose from, in percent.
SELECTABLE_THRESHOLDS = range(30, 81, 5)

TP = "true_positives"
FN = "false_negatives"
FP = "false_positives"
TN = "true_negatives"
N_ROWS = f"({TP} + {FN} + {FP} + {TN})"
ACCURACY = safe_divide(f"{TP} + {TN}", N_ROWS)


def predicted_good(probability: str) -> str:
    """Build the predicate for a positive prediction. A probability of exactly 0.5 predicts a bad harvest."""
    return f"({probability} > 0.5D)"


def count_correct(probability: str) -> str:
    """Build an aggregate expression that counts correct predictions."""
    return f"count_if(int({predicted_good(probability)}) = {LABEL})"


def _class_scores(tp: str, fn: str, fp: str) -> Mapping[str, str]:
    return {
        "precision_score": safe_divide(tp, f"{tp} + {fp}"),
        "recall_score": safe_divide(tp, f"{tp} + {fn}"),
        "f1_score": safe_divide(f"2 * {tp}", f"2 * {tp} + {fn} + {fp}"),
    }


_GOOD = _class_scores(TP, FN, FP)
_N_GOOD = f"({TP} + {FN})"
_BAD = _class_scores(TN, FP, FN)
_N_BAD = f"({TN} + {FP})"
_MACRO_AVG = {score: f"({_BAD[score]} + {_GOOD[score]}) / 2" for score in _GOOD}
_WEIGHTED_AVG = {
    score: safe_divide(f"{_BAD[score]} * {_N_BAD} + {_GOOD[score]} * {_N_GOOD}", N_ROWS)
    for score in _GOOD
}


def _confusion_aggregates(
    prediction: str, n_good: str = LABEL, n_bad: str = f"1 - {LABEL}"
) -> Mapping[str, str]:
    def sum_expr(value: str, condition: str = "true") -> str:
        return f"coalesce(sum(if({condition}, {value}, 0)), 0)"

    return {
        TP: sum_expr(n_good, prediction),
        FN: f"{sum_expr(n_good)} - {sum_expr(n_good, prediction)}",
        FP: sum_expr(n_bad, prediction),
        TN: f"{sum_expr(n_bad)} - {sum_expr(n_bad, prediction)}",
    }


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Count each model's true and false positives and negatives. Empty input yields zeros."""
    counts = [
        named_struct(
            model_key=literal(key),
            **_confusion_aggregates(predicted_good(probability_column(key))),
        )
        for key in MODELS
    ]
    return scored.selectExpr(inline_structs(counts))


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Unpivot ``confusion_counts`` into the four confusion matrix cells of each model."""
    cells = {(0, 0): TN, (0, 1): FP, (1, 0): FN, (1, 1): TP}
    rows = [
        named_struct(actual=literal(actual), predicted=literal(predicted), n_rows=count)
        for (actual, predicted), count in cells.items()
    ]
    return counts.selectExpr("model_key", inline_structs(rows))


def classification_report(counts: DataFrame) -> DataFrame:
    """Compute per-class, macro and weighted precision, recall and F1 from ``confusion_counts``."""
    rows = [
        named_struct(classe="'Mauvaise recolte'", **_BAD, support=_N_BAD),
        named_struct(classe="'Bonne recolte'", **_GOOD, support=_N_GOOD),
        named_struct(classe="'Moyenne macro'", **_MACRO_AVG, support=N_ROWS),
        named_struct(classe="'Moyenne ponderee'", **_WEIGHTED_AVG, support=N_ROWS),
    ]
    return counts.selectExpr("model_key", inline_structs(rows))


def metrics_by_threshold(
    scored: DataFrame, threshold_pcts: Iterable[int] = SELECTABLE_THRESHOLDS
) -> DataFrame:
    """Compute confusion counts, accuracy and macro F1 per model and decision threshold in one pass."""
    counts = [
        named_struct(
            model_key=literal(key),
            threshold_pct=literal(threshold_pct),
            **_confusion_aggregates(
                f"{probability_column(key)} >= {literal(threshold_pct / 100)}"
            ),
        )
        for threshold_pct in threshold_pcts
        for key in MODELS
    ]
    scores = columns(accuracy=ACCURACY, f1_macro=_MACRO_AVG["f1_score"])
    return scored.selectExpr(inline_structs(counts)).withColumns(scores)


def model_metrics(scored: DataFrame) -> DataFrame:
    """Compute each model's confusion counts, accuracy, macro scores and exact AUC in one scoring pass.

    The AUC is the fraction of positive-negative pairs that the model ranks correctly. Pairs are counted
    within each narrow score bucket and then across buckets, so no task sorts all of a model's scores.
    """
    confusion_aggs = _confusion_aggregates(predicted_good("probability"), "good", "bad")
    n_partitions = sort_tasks(scored)
    # A score may have several partial counts. A RANGE frame includes all tied rows, so no grouping is needed.
    bucket_window = "PARTITION BY model_key, bucket ORDER BY probability DESC RANGE"
    cumulative, tied = (
        f"sum(good) OVER ({bucket_window} {start})"
        for start in ("UNBOUNDED PRECEDING", "CURRENT ROW")
    )
    buckets = (
        score_tallies(scored, n_partitions)
        .repartition(n_partitions, "model_key", "bucket")
        .withColumns(columns(ahead=f"{cumulative} - {tied} / 2"))
        .groupBy("model_key", "bucket")
        .agg(
            *to_aliased_columns(
                good="sum(good)",
                bad="sum(bad)",
                won="sum(bad * ahead)",
                **confusion_aggs,
            )
        )
    )
    model_window = "PARTITION BY model_key ORDER BY bucket ROWS UNBOUNDED PRECEDING"
    return (
        with_every_model(buckets)
        .withColumns(columns(above=f"double(sum(good) OVER ({model_window}) - good)"))
        .groupBy("model_key")
        .agg(
            *to_aliased_columns(
                auc="try_divide(sum(won + bad * above), double(sum(good)) * sum(bad))",
                **{name: f"coalesce(sum({name}), 0)" for name in confusion_aggs},
            )
        )
        .withColumns(
            columns(
                model=model_name("model_key"),
                n_rows=N_ROWS,
                accuracy=ACCURACY,
                precision_macro=_MACRO_AVG["precision_score"],
                recall_macro=_MACRO_AVG["recall_score"],
                f1_macro=_MACRO_AVG["f1_score"],
            )
        )
    )


def hold_out_metrics(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return each model's metrics on the scored test set, along with its training accuracy."""
    train_metrics = confusion_counts(train).selectExpr(
        "model_key", f"{N_ROWS} AS n_train", f"{ACCURACY} AS train_accuracy"
    )
    return train_metrics.join(model_metrics(test), "model_key").selectExpr(
        "model_key",
        "model",
        "n_train",
        "n_rows AS n_test",
        "accuracy",
        "train_accuracy",
        "precision_macro",
        "recall_macro",
        "f1_macro",
        "auc",
        FP,
        FN,
    )


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank ``model_metrics`` by AUC and flag the most accurate model."""

    def rank_by(score: str) -> str:
        return f"row_number() OVER (ORDER BY {score} DESC, {model_order('model_key')})"

    return metrics.selectExpr(
        "model_key",
        "model",
        "auc",
        "accuracy",
        "f1_macro",
        FP,
        FN,
        f"{rank_by('auc')} AS rank_no",
        f"{rank_by('accuracy')} = 1 AS best_accuracy",
    )
