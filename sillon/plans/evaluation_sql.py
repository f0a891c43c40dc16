"""DuckDB reference queries for the ``evaluation`` jobs."""

from sillon.plans.common_sql import (
    CONTINUOUS,
    HISTORY,
    LABELLED,
    MEAN_PROBABILITY,
    MODEL_NAME,
    MODELS,
    SCORING_CTES,
    build_anchored_ctes,
    build_evidence_ctes,
    split,
    union_all,
)


def _confusion_counts(predicted_positive: str) -> str:
    return f"""count(*) FILTER (y = 1 AND {predicted_positive}) AS tp, count(*) FILTER (y = 1) - tp AS fn,
        count(*) FILTER (y = 0 AND {predicted_positive}) AS fp, count(*) FILTER (y = 0) - fp AS tn"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


_ACCURACY = _safe_divide("tp + tn", "tp + tn + fp + fn")
_F1_MACRO = f"{_safe_divide('tp', '2 * tp + fp + fn')} + {_safe_divide('tn', '2 * tn + fp + fn')}"

WITH_SCORES = f"""
WITH RECURSIVE plots AS (SELECT row_id AS id, * FROM {LABELLED}), {SCORING_CTES},
scores AS ({union_all("SELECT '#' AS model_key, # AS p, bonne_recolte AS y FROM scored", MODELS)}),
models AS (SELECT unnest({MODELS}) AS model_key, unnest([1, 2, 3]) AS model_no),
counts AS (
    SELECT model_key, model_no, {_confusion_counts("p > 0.5")}
    FROM models LEFT JOIN scores USING (model_key) GROUP BY model_key, model_no),
steps AS (SELECT model_key, p, sum(y) AS good, sum(1 - y) AS bad FROM scores GROUP BY ALL),
curve AS (
    SELECT *, sum(bad) OVER falling::BIGINT AS fp, sum(good) OVER falling::BIGINT AS tp,
        row_number() OVER falling = 1
            OR [bad, good] IS DISTINCT FROM lead([bad, good]) OVER falling AS kept
    FROM steps WINDOW falling AS (PARTITION BY model_key ORDER BY p DESC))
"""

CONFUSION_MATRIX = f"""{WITH_SCORES}
SELECT model_key, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
    unnest([tn, fp, fn, tp]) AS n_rows
FROM counts
"""

CLASSIFICATION_REPORT = f"""{WITH_SCORES}, classes AS (
    SELECT model_key, classe, {_safe_divide("hits", "said")} AS precision_score,
        {_safe_divide("hits", "support")} AS recall_score,
        {_safe_divide("2 * precision_score * recall_score", "precision_score + recall_score")} AS f1_score,
        support
    FROM (SELECT model_key, unnest(['Mauvaise recolte', 'Bonne recolte']) AS classe,
              unnest([tn, tp]) AS hits, unnest([tn + fn, tp + fp]) AS said,
              unnest([tn + fp, tp + fn]) AS support
          FROM counts))
SELECT * FROM classes
UNION ALL
SELECT model_key, 'Moyenne macro', avg(precision_score), avg(recall_score), avg(f1_score),
    sum(support)::BIGINT
FROM classes GROUP BY model_key
UNION ALL
SELECT model_key, 'Moyenne ponderee', {_safe_divide("sum(precision_score * support)", "sum(support)")},
    {_safe_divide("sum(recall_score * support)", "sum(support)")},
    {_safe_divide("sum(f1_score * support)", "sum(support)")}, sum(support)::BIGINT
FROM classes GROUP BY model_key
"""

THRESHOLD_SWEEP = f"""{WITH_SCORES}
SELECT model_key, pct::INT AS threshold_pct, tp AS true_positives, fn AS false_negatives,
    fp AS false_positives, tn AS true_negatives, {_ACCURACY} AS accuracy, {_F1_MACRO} AS f1_macro
FROM (SELECT model_key, pct, {_confusion_counts("p >= pct / 100")}
      FROM models LEFT JOIN scores USING (model_key), generate_series(30, 80, 5) t(pct)
      GROUP BY model_key, pct)
"""

MODEL_LEADERBOARD = f"""{WITH_SCORES}, areas AS (
    SELECT model_key, sum(bad * (tp - good / 2)) / nullif(sum(good) * sum(bad), 0) AS auc
    FROM curve GROUP BY model_key)
SELECT model_key, {MODEL_NAME} AS model, auc, {_ACCURACY} AS accuracy, {_F1_MACRO} AS f1_macro,
    fp AS false_positives, fn AS false_negatives,
    row_number() OVER (ORDER BY auc DESC, model_no)::INT AS rank_no,
    row_number() OVER (ORDER BY tp + tn DESC, model_no) = 1 AS best_accuracy
FROM counts LEFT JOIN areas USING (model_key)
"""

ROC_CURVE = f"""{WITH_SCORES}
SELECT model_key, row_number() OVER (model ORDER BY p DESC NULLS FIRST) - 1 AS point_no,
    p AS threshold, fp AS false_positives, tp AS true_positives,
    fp / nullif(max(fp) OVER model, 0) AS fpr, tp / nullif(max(tp) OVER model, 0) AS tpr
FROM (SELECT model_key, p, fp, tp FROM curve WHERE kept
      UNION ALL SELECT model_key, NULL, 0, 0 FROM models)
WINDOW model AS (PARTITION BY model_key)
"""

_TEST_PLOTS = (
    f"plots AS (SELECT row_id AS id, * FROM {split(HISTORY)} WHERE split = 'test')"
)
_TRAIN = f"(SELECT * FROM {split(HISTORY)} WHERE split = 'train')"
ANCHOR_BACKTEST = f"""{build_anchored_ctes(_TEST_PLOTS, MEAN_PROBABILITY, _TRAIN)}
SELECT conformite_csv, count(*) AS n_rows, sum(bonne_recolte)::BIGINT AS n_good,
    avg(m) AS mean_model, avg(p) AS mean_final,
    count(*) FILTER ((m >= 0.5)::INT = bonne_recolte) AS n_right_model,
    count(*) FILTER ((p >= 0.5)::INT = bonne_recolte) AS n_right_final
FROM anchored GROUP BY conformite_csv
"""

_FEATURE_SETS = {
    "all": CONTINUOUS,
    "no_weather": ["annee", "altitude_m", "superficie_ha", "nb_menages"],
}
_PARAM_GRID_QUERY = " UNION ALL ".join(
    f"(WITH {build_evidence_ctes(columns, k)} SELECT '{feature_set}' AS roles, {k} AS k, id, w, r FROM evidence)"
    for feature_set, columns in _FEATURE_SETS.items()
    for k in (5, 10, 25, 50)
)
ANCHOR_TUNING = f"""
WITH RECURSIVE {_TEST_PLOTS}, history AS {_TRAIN}, {SCORING_CTES},
settings AS (FROM ({_PARAM_GRID_QUERY} UNION ALL SELECT 'none', 0, id, 0, NULL FROM plots))
SELECT roles, k, count(*) AS n_rows, count(*) FILTER (w = 1) AS n_exact,
    count(*) FILTER (p >= 0.5 AND bonne_recolte = 0) AS false_positives,
    count(*) FILTER (p < 0.5 AND bonne_recolte = 1) AS false_negatives,
    avg(p) AS mean_final, avg((p - bonne_recolte) ** 2) AS brier
FROM (SELECT *, (1 - w) * {MEAN_PROBABILITY} + w * coalesce(r, 0) AS p FROM scored JOIN settings USING (id))
GROUP BY roles, k
"""
