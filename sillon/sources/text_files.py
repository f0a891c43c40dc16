"""Read and write many individually named text files, such as one per upload or request."""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from sillon.runtime import num_compute_partitions
from sillon.sources.storage import (
    create_directory,
    find_published_path,
    replacing,
    get_qualified_uri,
)
from sillon.sources.task_files import write_file

NUM_SUBFOLDERS = 256


def sharded_path_sql(id_expr: str, name_expr: str) -> str:
    """Build SQL for a file path hash-sharded by ID, to limit the number of files per directory."""
    return (
        f"concat(pmod(xxhash64(bigint({id_expr})), {NUM_SUBFOLDERS}), '/', {name_expr})"
    )


def publish_text_files(
    chunks: DataFrame, folder: str, prepartitioned: bool = False
) -> None:
    """Replace ``folder`` with one UTF-8 file per relative ``path``, concatenating ``text`` in ``place`` order.

    Each file is streamed from Spark's external sort, so it need not fit in memory. Set
    ``prepartitioned`` to skip the shuffle when each file's chunks are already in a single partition.
    """
    spark = chunks.sparkSession
    with replacing(spark, folder) as staging_dir:
        uri = create_directory(spark, staging_dir)

        def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(
                zip(batch["path"].to_pylist(), batch["text"].to_pylist())
                for batch in batches
            )
            filesystem, root = fs.FileSystem.from_uri(uri)
            for path, file_rows in groupby(rows, itemgetter(0)):
                write_file(f"{root}/{path}", map(itemgetter(1), file_rows), filesystem)
            yield from ()

        sorted_chunks = (
            chunks
            if prepartitioned
            else chunks.repartition(num_compute_partitions(spark), "path")
        ).sortWithinPartitions("path", "place")
        write_df = sorted_chunks.selectExpr("path", "binary(text) AS text").mapInArrow(
            write_files, "path STRING"
        )
        write_df.write.format("noop").mode("append").save()


def fetch_text_files(paths_df: DataFrame, folder: str) -> DataFrame:
    """Add the ``content`` of each ``path`` relative to ``folder``, dropping rows whose file is missing.

    Files are opened directly, without listing the directory.
    """
    uri = get_qualified_uri(
        paths_df.sparkSession,
        find_published_path(paths_df.sparkSession, folder) or folder,
    )

    def read_if_exists(filesystem: fs.FileSystem, path: str) -> bytes | None:
        try:
            with filesystem.open_input_file(path) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    @arrow_udf("binary")
    def read_files(paths: pa.Array) -> pa.Array:
        filesystem, root = fs.FileSystem.from_uri(uri)
        return pa.array(
            (
                read_if_exists(filesystem, f"{root}/{path}")
                for path in paths.to_pylist()
            ),
            pa.binary(),
        )

    return paths_df.withColumn(
        "content", read_files.asNondeterministic()("path")
    ).filter("content IS NOT NULL")
