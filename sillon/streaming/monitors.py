"""Streaming aggregations over the harvest observations and the prediction log.

No watermark is set, so late rows are always included. State stays small regardless: a few
aggregates per column, per province and crop, or per day and model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sillon.domain import NUMERIC_COLUMNS
from sillon.functions.sql import to_aliased_columns
from sillon.operators import profiling, segments
from sillon.runtime import new_shared_path
from sillon.sources.tables import stream_table, table_path
from sillon.streaming.sinks import UpsertTable, run_foreach_batch


def stream_quality_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update missing-value counts and summary statistics for the numeric columns."""
    harvests = stream_table(spark, data_dir, "harvests", files_per_batch)
    stats = profiling.compute_moments(harvests, NUMERIC_COLUMNS)
    report = _upsert_aggregate(stats, ["colonne"], output_dir, "quality_profile")
    return profiling.pad_missing_column_stats(report, NUMERIC_COLUMNS).fillna(
        0, ["nb_manquants", "n_values"]
    )


def stream_segment_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update counts and means by province and crop."""
    stats = segments.segment_means(
        stream_table(spark, data_dir, "harvests", files_per_batch)
    )
    return _upsert_aggregate(
        stats, ["province", "culture"], output_dir, "segment_profile"
    )


def stream_log_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate the log by day and model: total and below-threshold counts, mean consensus and latest prediction."""
    stats = (
        stream_table(spark, data_dir, "prediction_log", files_per_batch)
        .groupBy(*to_aliased_columns(log_day="date(saved_at)"), "modele")
        .agg(
            *to_aliased_columns(
                n_records="count(*)",
                n_to_watch="count_if(probabilite_bonne < seuil)",
                mean_consensus="avg(consensus)",
                last_log_id="max(log_id)",
                last_prediction="max_by(prediction, log_id)",
            )
        )
    )
    return _upsert_aggregate(stats, ["log_day", "modele"], output_dir, "log_daily")


def _upsert_aggregate(
    agg_df: DataFrame, keys: Sequence[str], output_dir: str | None, name: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the table ``name`` and return its current rows."""
    spark = agg_df.sparkSession
    output_dir = output_dir or new_shared_path(spark, name)
    table = UpsertTable(
        spark, table_path(output_dir, name), agg_df.schema.toDDL(), keys
    )
    run_foreach_batch(agg_df, table.write, output_dir, name)
    return table.rows()
