"""Append-only prediction log with one record per request. Assumes a single writer at a time.

Files are sorted by request ID and lookups filter on IDs, so a small append reads little more than
the Parquet footers.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sillon.functions.cleaning import format_crop
from sillon.functions.formatting import format_timestamp
from sillon.functions.numbers import id_buckets
from sillon.functions.sql import columns
from sillon.operators.joins import near_keys
from sillon.operators.ordering import with_rank
from sillon.runtime import materialize
from sillon.sources.storage import is_committed, create_marker_file, glob_paths
from sillon.sources.tables import SCHEMAS, read_optional, table_path

TABLE_NAME = "prediction_log"
REACHED_MARKER = "_reached"
IDS_PER_MARKER = 1_000_000


@dataclass(frozen=True)
class PredictionLog:
    """The prediction log table under ``folder``, which need not exist yet."""

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        """The storage path of the log table."""
        return table_path(self.folder, TABLE_NAME)

    def records(self) -> DataFrame:
        """Read all records. Legacy records that predate request IDs have a null ``request_id``."""
        return read_optional(
            self.spark, self.path, f"request_id BIGINT, {SCHEMAS[TABLE_NAME]}"
        )

    def for_export(self) -> DataFrame:
        """Return all records with the timestamp and crop formatted for export."""
        formatted_cols = columns(
            saved_at=format_timestamp("saved_at"), culture=format_crop("culture")
        )
        return self.records().drop("request_id").withColumns(formatted_cols)

    def audit_records(self) -> DataFrame:
        """Return the records that have a ``request_id``, in the format passed to ``append``."""
        request_records = self.records().filter("request_id IS NOT NULL").drop("log_id")
        return request_records.withColumns(
            columns(saved_at=format_timestamp("saved_at"))
        )

    def start_from(self, source_log: "PredictionLog") -> None:
        """Seed a new log with a copy of ``source_log``, or resume an interrupted copy."""
        if not is_committed(self.spark, self.path):
            missing_records = source_log.records().join(
                self.records(), "log_id", "left_anti"
            )
            missing_records.write.parquet(self.path, mode="append")

    def unlogged(self, requests: DataFrame) -> DataFrame:
        """Return the requests not yet logged. Appending only these makes retries idempotent."""
        requests = materialize(requests)
        return requests.join(
            near_keys(self.records(), requests, "request_id"), "request_id", "left_anti"
        )

    def append(self, audit_records: DataFrame) -> None:
        """Append records, assigning the next sequential ``log_id`` values."""
        log_df = self.records()
        # Marker files record a high-water mark, so only records above it are scanned for the maximum ID.
        markers = glob_paths(self.spark, f"{self.path}/{REACHED_MARKER}", "*")
        high_water_mark = max(
            (int(marker.rpartition("/")[2]) for marker in markers), default=0
        )
        (last_id,) = (
            log_df.filter(f"log_id > {high_water_mark}")
            .selectExpr(f"coalesce(max(log_id), {high_water_mark})")
            .first()
        )
        ranked_df = with_rank(
            materialize(audit_records), [], id_buckets("request_id"), "request_id"
        )
        storage_cols = columns(
            log_id=f"{last_id}L + rank_no", saved_at="CAST(saved_at AS TIMESTAMP_NTZ)"
        )
        new_records = (
            ranked_df.withColumns(storage_cols)
            .select(*log_df.columns)
            .sortWithinPartitions("request_id")
        )
        new_records.write.parquet(self.path, mode="append")
        if last_id > high_water_mark + IDS_PER_MARKER:
            create_marker_file(self.spark, f"{self.path}/{REACHED_MARKER}/{last_id}")
