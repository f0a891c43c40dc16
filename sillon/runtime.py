"""Cluster-safe utilities: shared storage, checkpoints, size-checked collects and concurrent jobs."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id, struct

SMALL_ROWS = 100_000
SMALL_BYTES = 32 * 1024 * 1024
ROWS_PER_TASK = 500_000
SHUFFLE_FILE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out. It then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _shared_dir_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                not current_dir
                or urlparse(configured_dir).path.rstrip("/") not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not _is_local_master(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            temp_dir = tempfile.mkdtemp(prefix="sillon-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_columnar(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` as Parquet, which is much smaller than a checkpoint and supports column pruning."""
    path = new_shared_path(frame.sparkSession, purpose)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def precompute(frame: DataFrame) -> DataFrame:
    """Eagerly evaluate ``frame``: collect it into a local DataFrame if small, otherwise checkpoint it.

    Row count and byte size are measured on an executor, so an oversized DataFrame sends only one
    row to the driver.
    """
    head_df = frame.limit(SMALL_ROWS + 1).coalesce(1)
    head_df = head_df.select(
        struct("*").alias("row"), spark_partition_id().alias("task")
    )
    count_expr, size_expr = (
        f"{agg} OVER (PARTITION BY task)"
        for agg in ("count(*)", "sum(octet_length(string(row)))")
    )
    measured_df = head_df.selectExpr(
        "row",
        f"{count_expr} <= {SMALL_ROWS} AND {size_expr} <= {SMALL_BYTES} AS _small",
    )
    arrow_table = (
        measured_df.filter("_small OR monotonically_increasing_id() = 0")
        .select("_small", "row.*")
        .toArrow()
    )
    if len(arrow_table) and not arrow_table["_small"][0].as_py():
        return materialize(frame)
    return frame.sparkSession.createDataFrame(
        arrow_table.drop_columns("_small"), frame.schema
    )


def broadcast_if_small(precomputed: DataFrame) -> DataFrame:
    """Add a broadcast hint to a ``precompute`` result only if it passed the size check."""
    return broadcast(precomputed) if precomputed.isLocal() else precomputed


def lookup_table(frame: DataFrame) -> DataFrame:
    """Prepare a lookup table for a broadcast join if it is small, or a shuffle join otherwise."""
    return broadcast_if_small(precompute(frame))


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer; otherwise return it unchanged."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(cores)
        if scan_df.rdd.getNumPartitions() < cores
        else scan_df
    )


def repartition_scan(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it has too many rows per task; otherwise apply ``spread``.

    Spark splits files by compressed size, so one split of a narrow table can hold millions of rows.
    """
    n_rows = scan_df.count()
    if n_rows <= ROWS_PER_TASK * scan_df.rdd.getNumPartitions():
        return spread(scan_df)
    return scan_df.repartition(
        num_partitions_for_rows(scan_df.sparkSession, n_rows), key
    )


def num_partitions_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the smallest multiple of the core count that limits each task to about ``ROWS_PER_TASK`` rows."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(n_rows / ROWS_PER_TASK / cores), 1)


def coalesce_small_partitions(
    frame: DataFrame, n_rows: int, min_rows_per_task: int
) -> DataFrame:
    """Coalesce small partitions so that task launch overhead does not dominate repeated passes."""
    return frame.coalesce(n_rows // min_rows_per_task + 1)


def num_compute_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count for data that is small but expensive to process."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local_master(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for the jobs started inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
