"""Jobs that write, read and report on the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from sillon.functions.formatting import (
    format_percent,
    format_percentage_points,
    format_quantity,
)
from sillon.functions.sql import literal
from sillon.operators.forms import audit_records
from sillon.plans.evaluation import model_leaderboard
from sillon.plans.quality import dataset_summary, target_distribution
from sillon.plans.serving import load_serving_inputs
from sillon.runtime import run_concurrently, new_shared_path
from sillon.sources.csv_files import write_csv
from sillon.sources.prediction_log import PredictionLog

LATEST_RECORDS_LIMIT = 6


def prediction_record(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Build the audit record for each request without writing to the log."""
    return audit_records(*load_serving_inputs(spark, data_dir, models_dir, index_dir))


def predict_and_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Append an audit record for each unlogged request and return the records for all requests.

    The log in ``output_dir`` is initialised as a copy of the one in ``data_dir``. Pass the same
    path for both to append in place, which requires the log to be a directory of files.
    """
    log = PredictionLog(spark, output_dir or new_shared_path(spark, "log"))
    (requests, models, history), _ = run_concurrently(
        spark,
        lambda: load_serving_inputs(spark, data_dir, models_dir, index_dir),
        lambda: log.start_from(PredictionLog(spark, data_dir)),
    )
    log.append(audit_records(log.unlogged(requests), models, history))
    return log.audit_records().join(requests, "request_id", "left_semi")


def log_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full log as CSV and return it. A missing log produces an empty export."""
    export_df = PredictionLog(spark, data_dir).for_export()
    write_csv(
        export_df,
        output_dir or new_shared_path(spark, "log-export"),
        "prediction_history",
    )
    return export_df


def log_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six most recently appended records with the log's total row count."""
    log_df = PredictionLog(spark, data_dir).for_export()
    latest_df = log_df.orderBy("log_id", ascending=False).limit(LATEST_RECORDS_LIMIT)
    rank_expr = "row_number() OVER (ORDER BY log_id DESC) AS rank_no"
    return latest_df.selectExpr(rank_expr, f"{log_df.count()}L AS log_size", "*")


def format_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's probabilities, rainfall and anchoring adjustment for display."""
    return (
        PredictionLog(spark, data_dir)
        .records()
        .selectExpr(
            "log_id",
            f"{format_percent('probabilite_bonne')} AS final_text",
            f"{format_percent('probabilite_historique_csv')} AS history_text",
            f"{format_quantity('pluviometrie_mm', 'mm')} AS rain_text",
            f"{format_percentage_points('(probabilite_bonne - probabilite_modele_brut)')} AS shift_text",
        )
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return one row of home page KPIs: dataset size, class balance, best model and latest prediction."""

    def class_percentage_expr(label: str) -> str:
        percentage = (
            f"coalesce(max(if(libelle = {literal(label)}, pourcentage, NULL)), 0)"
        )
        return f"{percentage} AS pct_{label.lower()}"

    kpi_dfs = [
        dataset_summary(spark, data_dir).selectExpr(
            "n_rows AS n_observations", "n_provinces", "n_cultures"
        ),
        target_distribution(spark, data_dir).selectExpr(
            class_percentage_expr("Bonne"),
            class_percentage_expr("Mauvaise"),
            class_percentage_expr("Manquante"),
        ),
        model_leaderboard(spark, data_dir, models_dir).selectExpr(
            "min_by(model, rank_no) AS best_model", "min_by(auc, rank_no) AS best_auc"
        ),
        log_latest(spark, data_dir).selectExpr(
            "coalesce(max(log_size), 0) AS log_size",
            "min_by(prediction, rank_no) AS last_prediction",
            "min_by(province, rank_no) AS last_province",
            "min_by(culture, rank_no) AS last_culture",
            "min_by(probabilite_bonne, rank_no) AS last_probability",
        ),
    ]
    # The DataFrames have one row each and disjoint columns, so max() picks each column's only value.
    combined_df = kpi_dfs[0]
    for kpi_df in kpi_dfs[1:]:
        combined_df = combined_df.unionByName(kpi_df, allowMissingColumns=True)
    return combined_df.selectExpr(
        *(f"max({column}) AS {column}" for column in combined_df.columns)
    )
