"""Idempotent Parquet sinks and helpers for running a stream over all available input.

Tables are partitioned by micro-batch id. After a failure, Spark replays the last batch with the
same id. The replay overwrites only its own partition, so no rows are lost or duplicated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sillon.operators.joins import lookup_join, near_keys
from sillon.operators.ordering import first_rows
from sillon.runtime import precompute
from sillon.sources.storage import glob_paths, publish_parquet
from sillon.sources.tables import empty_table


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: micro-batches write only changed rows, and reads return the latest row per key.

    Compaction happens on write, on a power-of-two schedule: every second batch merges in the previous
    batch, every fourth the previous three, and so on. After ``n`` batches a read opens at most
    ``log2(n) + 1`` partitions, each sorted by the first key. Superseded partitions are never read again.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def rows(self) -> DataFrame:
        """Return the latest row for each key."""
        batch_ids = [
            int(path.rpartition("=")[2])
            for path in glob_paths(self.spark, self.path, "batch_id=*")
        ]
        return self._latest(self._versions(0, max(batch_ids, default=-1) + 1))

    def rows_for(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest rows written before ``batch_id`` that match ``keys_df`` on the first key column."""
        lookup_keys = precompute(keys_df.select(self.keys[0]).distinct())
        candidates = near_keys(self._versions(0, batch_id), lookup_keys, self.keys[0])
        return self._latest(
            lookup_join(candidates, lookup_keys, self.keys[0], "left_semi")
        )

    def write(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the changed rows of a micro-batch. Must be called for every batch, even an empty one."""
        if batch_id % 2:
            prior_versions = self._versions(batch_id & (batch_id + 1), batch_id)
            updates = self._latest(
                prior_versions.unionByName(
                    updates.selectExpr("*", f"{batch_id} AS batch_id")
                )
            )
        write_batch(updates.sortWithinPartitions(*self.keys), self.path, batch_id)

    def _versions(self, start: int, stop: int) -> DataFrame:
        """Read the minimal set of partitions that covers the batch ids in ``[start, stop)``."""
        paths = []
        schema = f"{self.schema}, batch_id BIGINT"
        while stop > start:
            paths.append(f"{self.path}/batch_id={stop - 1}")
            stop &= stop - 1
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths) if paths else empty_table(self.spark, schema)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return first_rows(versions, self.keys, "batch_id DESC", 1).drop(
            "rank_no", "batch_id"
        )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own ``batch_id`` partition."""
    publish_parquet(df, f"{path}/batch_id={batch_id}")


def checkpoint_path(output_dir: str, name: str) -> str:
    """Return the checkpoint location of the stream ``name``, under its output directory."""
    return f"{output_dir}/checkpoints/{name}"


def run_available_now(writer: DataStreamWriter, output_dir: str, name: str) -> None:
    """Process all input that has arrived since the stream last ran."""
    writer = writer.option("checkpointLocation", checkpoint_path(output_dir, name))
    writer.trigger(availableNow=True).start().awaitTermination()


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
) -> None:
    """Run the stream in update mode, calling ``process_batch`` with each micro-batch and its id."""
    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        name,
    )
