"""Jobs that score prediction requests with the persisted models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sillon.functions.labels import (
    confidence_band,
    long_prediction_label,
    risk_level,
    prediction_label,
)
from sillon.functions.sql import literal
from sillon.operators import advice, forms, variants
from sillon.operators.html_report import report_pages
from sillon.operators.neighbours import NEIGHBOURS
from sillon.operators.scoring import unpivot_by_model, with_votes
from sillon.plans.evaluation import model_leaderboard
from sillon.plans.serving import load_serving_inputs
from sillon.runtime import (
    run_concurrently,
    lookup_table,
    new_shared_path,
    num_compute_partitions,
)
from sillon.sources.releases import Release
from sillon.sources.report_pages import publish_reports, read_published_reports
from sillon.sources.storage import publish_parquet
from sillon.sources.tables import read_requests, table_path


def request_violations(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """List the inputs of each request that are missing, out of bounds or unknown to the models."""
    categories = Release(spark, models_dir or data_dir).expectations.categories
    return forms.find_violations(read_requests(spark, data_dir), categories)


def score_long(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the predicted label and class probabilities, with one row per request and model."""
    scored_df = Release(spark, models_dir or data_dir).models.score(
        read_requests(spark, data_dir)
    )
    return unpivot_by_model(scored_df, ["request_id", "seuil"]).selectExpr(
        "request_id",
        "model_key",
        f"{prediction_label('probability', 'seuil')} AS prediction",
        "probability AS prob_bonne",
        "1 - probability AS risque_mauvaise",
    )


def model_consensus(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the majority vote and agreement ratio of the three models for each request."""
    scored_df = Release(spark, models_dir or data_dir).models.score(
        read_requests(spark, data_dir)
    )
    return with_votes(scored_df, "seuil").select(
        "request_id",
        "mean_probability",
        "votes_bonne",
        "consensus_prediction",
        "consensus_ratio",
        "unanimous",
    )


def historical_anchor(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    index_dir: str | None = None,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Adjust each request's model probability using the outcomes of exact matches or nearest neighbours."""
    return forms.assess_requests(
        *load_serving_inputs(spark, data_dir, models_dir, index_dir, k)
    ).select(
        "request_id",
        "model_probability",
        "historical_probability",
        "mean_distance",
        "history_weight",
        "final_probability",
        "source_conformite",
        "conformite_csv",
    )


def risk_bands(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the predicted label, confidence band and risk level for each request."""
    return forms.assess_requests(
        *load_serving_inputs(spark, data_dir, models_dir, index_dir)
    ).selectExpr(
        "request_id",
        "final_probability AS probability",
        f"{long_prediction_label('final_probability', 'seuil')} AS prediction",
        f"{confidence_band('final_probability', 'seuil')} AS confidence",
        f"{risk_level('final_probability')} AS niveau_risque",
    )


def recommendations(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Return prioritised farming recommendations for each request."""
    return advice.explode_advice(
        forms.assess_requests(
            *load_serving_inputs(spark, data_dir, models_dir, index_dir)
        )
    )


def local_sensitivity(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Rank eight single-feature changes to each plot by their impact on the selected model's probability."""
    return variants.compute_sensitivity(
        read_requests(spark, data_dir), Release(spark, models_dir or data_dir).models
    )


def response_curve(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute each model's probability for each plot over a rainfall grid from 350 to 1,350 mm."""
    return variants.rainfall_response(
        read_requests(spark, data_dir), Release(spark, models_dir or data_dir).models
    )


def intervention_table(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    index_dir: str | None = None,
    anchored: bool = True,
) -> DataFrame:
    """Compare rainfall, fertiliser and irrigation scenarios by their gain in anchored or raw probability."""
    requests_df, models, history = load_serving_inputs(
        spark, data_dir, models_dir, index_dir
    )
    return variants.compare_interventions(
        requests_df, models, history if anchored else None
    )


def what_if(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Simulate each request's weather and practice changes, and return the impact and new risk level."""
    return variants.simulate_requested_changes(
        *load_serving_inputs(spark, data_dir, models_dir, index_dir)
    )


def province_outlook(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Count at-risk plots per province, and how many are predicted good with fertiliser or irrigation."""
    requests_df, models, history = load_serving_inputs(
        spark, data_dir, models_dir, index_dir
    )
    return variants.summarize_risk_by(requests_df, "province", models, history)


def row_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Write one HTML report per request to the ``reports`` table, and return that table.

    Files are sorted by ``request_id``, so a point lookup can skip most of each file.
    """
    path = table_path(output_dir or new_shared_path(spark, "reports"), "reports")
    return publish_parquet(
        _build_report_pages(spark, data_dir, models_dir, index_dir), path
    )


def report_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Publish one HTML report file per request, then read the files back as a DataFrame."""
    output_dir = output_dir or new_shared_path(spark, "reports")
    publish_reports(
        _build_report_pages(spark, data_dir, models_dir, index_dir),
        output_dir,
        dealt=True,
    )
    return read_published_reports(read_requests(spark, data_dir), output_dir)


def fetch_reports(
    spark: SparkSession, reports_folder: str, request_ids: Sequence[int] = ()
) -> DataFrame:
    """Fetch the reports published by ``report_files`` for the given request IDs."""
    ids_df = spark.sql(
        f"SELECT explode(CAST({literal(request_ids)} AS ARRAY<BIGINT>)) AS request_id"
    )
    return read_published_reports(ids_df, reports_folder)


def _build_report_pages(
    spark: SparkSession, data_dir: str, models_dir: str | None, index_dir: str | None
) -> DataFrame:
    """Render one HTML page per request, partitioned by ``request_id``."""
    assessed_df, auc_df = run_concurrently(
        spark,
        lambda: forms.assess_requests(
            *load_serving_inputs(spark, data_dir, models_dir, index_dir)
        ),
        lambda: lookup_table(
            model_leaderboard(spark, data_dir, models_dir).select("model_key", "auc")
        ),
    )
    return report_pages(
        assessed_df.repartition(
            num_compute_partitions(spark), "request_id"
        ).sortWithinPartitions("request_id"),
        auc_df,
    )
