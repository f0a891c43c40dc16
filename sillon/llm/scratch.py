"""Materialization of intermediate DataFrames in shared storage."""

from pyspark.sql import DataFrame

from sillon.runtime import SHUFFLE_FILE_CLEANUP_KEY, new_shared_path, setting


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` as compressed Parquet and read it back, so it survives executor loss.

    Its upstream shuffle files are no longer needed, so Spark is set to clean them up immediately.
    """
    spark = frame.sparkSession
    path = new_shared_path(spark, purpose)
    with setting(spark, SHUFFLE_FILE_CLEANUP_KEY, "true"):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)
