"""Streaming jobs that score requests and uploaded lines against static models and history."""

from pyspark.sql import DataFrame, SparkSession

from sillon.domain import DEFAULT_THRESHOLD, PROBABILITY_COLUMNS
from sillon.operators import uploads
from sillon.operators.anchoring import score_batch
from sillon.operators.forms import audit_records
from sillon.operators.scoring import with_votes
from sillon.plans.serving import load_or_build_history
from sillon.runtime import (
    run_concurrently,
    materialize,
    new_shared_path,
    setting,
    spread,
)
from sillon.sources.prediction_log import PredictionLog
from sillon.sources.releases import Release
from sillon.sources.tables import read_table, stream_table, table_path
from sillon.streaming.sinks import (
    UpsertTable,
    run_available_now,
    run_foreach_batch,
    write_batch,
)

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

UPLOAD_TOTALS_SCHEMA = """upload_id BIGINT, n_scored BIGINT, n_to_watch BIGINT, sum_consensus DOUBLE,
    sum_probability DOUBLE"""


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Deduplicate requests and append the three model scores and the consensus vote for each.

    A duplicate can arrive at any time, so every request id is retained in the RocksDB state store.
    """
    output_dir = output_dir or new_shared_path(spark, "request_scores")
    path = table_path(output_dir, "request_scores")
    requests = stream_table(spark, data_dir, "plot_requests", files_per_batch)
    scored = Release(spark, models_dir or data_dir).models.score(
        requests.dropDuplicates(["request_id"])
    )
    scores = with_votes(scored, "seuil").select(
        "request_id", *PROBABILITY_COLUMNS, "consensus_prediction", "consensus_ratio"
    )
    with setting(
        spark,
        "spark.sql.streaming.stateStore.providerClass",
        ROCKSDB_STATE_STORE_PROVIDER,
    ):
        run_available_now(
            scores.writeStream.format("parquet").option("path", path),
            output_dir,
            "request_scores",
        )
    return spark.read.schema(scores.schema).parquet(path)


def stream_predict_and_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    models_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Make a history-anchored prediction for each request and log its audit record exactly once.

    Requests already in the log are skipped, which handles both duplicates and replayed batches.
    """
    output_dir = output_dir or new_shared_path(spark, "log")
    log = PredictionLog(spark, output_dir)
    release = Release(spark, models_dir or data_dir)
    models = release.models
    history = load_or_build_history(spark, data_dir, index_dir, release.roles)

    def log_batch(batch_df: DataFrame, _batch_id: int) -> None:
        requests = materialize(log.unlogged(batch_df.distinct()))
        log.append(audit_records(requests, models, history))

    stream = stream_table(spark, data_dir, "plot_requests", files_per_batch)
    run_foreach_batch(stream, log_batch, output_dir, "prediction_log")
    return log.audit_records()


def stream_score_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    files_per_batch: int | None = None,
    models_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Score uploaded lines as they arrive and maintain running totals per upload."""
    output_dir = output_dir or new_shared_path(spark, "uploads")
    scored_path, rejected_path, totals_path = (
        table_path(output_dir, name)
        for name in ("scored_lines", "unreadable_lines", "upload_tallies")
    )
    headers = uploads.parse_headers(read_table(spark, data_dir, "uploads"))
    release = Release(spark, models_dir or data_dir)
    models = release.models
    history = load_or_build_history(spark, data_dir, index_dir, release.roles)
    totals = UpsertTable(spark, totals_path, UPLOAD_TOTALS_SCHEMA, ["upload_id"])

    def score_lines(lines: DataFrame, batch_id: int) -> None:
        parsed = materialize(uploads.parse_lines(spread(lines), headers))
        plots = materialize(uploads.conform_to_schema(parsed, release.expectations))
        scored = materialize(score_batch(plots, models, history, threshold))
        batch_totals = uploads.sum_counts_by_upload(
            uploads.compute_line_counts(scored, threshold)
        )
        run_concurrently(
            spark,
            lambda: write_batch(scored, scored_path, batch_id),
            lambda: write_batch(
                uploads.get_rejected_lines(parsed), rejected_path, batch_id
            ),
            lambda: totals.write(
                uploads.sum_counts_by_upload(
                    totals.rows_for(batch_totals, batch_id).union(batch_totals)
                ),
                batch_id,
            ),
        )

    stream = stream_table(spark, data_dir, "upload_lines", files_per_batch)
    run_foreach_batch(stream, score_lines, output_dir, "scored_lines")
    return totals.rows().selectExpr(
        "upload_id",
        "n_scored",
        "n_to_watch",
        "sum_consensus / n_scored AS mean_consensus",
        "sum_probability / n_scored AS mean_probability",
    )
