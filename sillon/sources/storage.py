"""Publish output to any Hadoop file system without deleting existing data."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Spark ignores directories whose names start with an underscore.
REPLACED_MARKER = "_replaced"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def create_directory(spark: SparkSession, path: str) -> str:
    """Create a directory that must not already exist and return its qualified URI for use in tasks."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already.")
    fs.mkdirs(hadoop_path)
    return get_qualified_uri(spark, path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``folder`` matching a glob pattern, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which appears atomically on every file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def new_timestamped_id() -> str:
    """Generate a unique ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def find_published_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path``, its backup if a replacement was interrupted, or None if neither exists."""
    return next(
        (
            candidate
            for candidate in (path, _backup_path(path), path)
            if exists(spark, candidate)
        ),
        None,
    )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and move it to ``path`` if the block succeeds.

    Existing output stays in place until the write completes, so a failed run leaves it intact.
    It is then archived in a timestamped directory under ``_replaced``.
    """
    parent, _, name = path.rpartition("/")
    staging_path = f"{parent}/_staged-{new_timestamped_id()}"
    backup_path = _backup_path(path)

    def archive_backup() -> None:
        if exists(spark, backup_path):
            _move(
                spark,
                backup_path,
                f"{parent}/{REPLACED_MARKER}/{new_timestamped_id()}/{name}",
            )

    yield staging_path
    if exists(spark, path):
        archive_backup()
        _move(spark, path, backup_path)
    _move(spark, staging_path, path)
    archive_backup()


def publish_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing any existing table, and read it back."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _backup_path(path: str) -> str:
    # Partition discovery picks up even hidden directories if their names contain an equals sign.
    parent, _, name = path.rpartition("/")
    return f"{parent}/_outgoing-{name.replace('=', '-')}"


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Could not move {source} to {target}.")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
