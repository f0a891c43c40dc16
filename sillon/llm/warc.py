"""Read and write web pages as WARC archives, the standard exchange format for web crawls.

Spark assigns whole archives to tasks. Each is streamed one gzip member at a time, so only a few
records are in memory regardless of file size (``warc_records``).
"""

import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    pmod,
    regexp_extract,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sillon.llm import warc_records
from sillon.llm.expressions import text_bytes
from sillon.llm.ranges import get_shuffle_partitions
from sillon.sources.storage import create_directory
from sillon.sources.task_files import open_file, write_file

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_URN_PREFIX = "urn:sillon:page:"
BATCH_BYTES = 4 << 20
ROWS_AT_ONCE = 512


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archives in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets a response record
    and the others get payload-free revisit records that refer to it. Null HTML becomes an empty payload
    and a null URL becomes ``about:blank``. Duplicate rows produce duplicate records. A page with a null
    id is always a response and is never referenced. ``_SUCCESS`` is written once all archives are complete.
    """
    uri = create_directory(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_archive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(start, ROWS_AT_ONCE)
            for batch in batches
            for start in range(0, len(batch), ROWS_AT_ONCE)
        )
        members = (
            _serialize_page(page, date)
            for block in blocks
            for page in block.to_pylist()
        )
        if first_member := next(members, None):
            write_file(
                f"{uri}/pages-{TaskContext.get().partitionId():06d}.warc.gz",
                chain([first_member], members),
            )
        yield from ()

    write_df = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_archive, "file STRING"
    )
    write_df.write.format("noop").mode("append").save()
    write_file(f"{uri}/_SUCCESS", ())


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the ``.warc.gz`` files under ``folder``, using ``RECORD_SCHEMA``.

    ``offset`` is the byte offset of the record's gzip member. Header names are lowercased. ``problem``
    is null, ``bad_gzip``, ``bad_framing``, ``bad_block_digest`` or ``bad_payload_digest``.
    """

    def read_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            buffer, buffered_bytes = [], 0
            with open_file(path) as stream:
                for record in warc_records.read_records(stream):
                    buffer.append({"file": path, **record})
                    buffered_bytes += len(record.get("payload", b""))
                    if buffered_bytes >= BATCH_BYTES or len(buffer) == ROWS_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("_metadata.file_path").mapInArrow(
        read_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by ``write_warc``, or null if it has none."""
    return regexp_extract(record_id, f"^<{PAGE_URN_PREFIX}(-?[0-9]+)>$", 1).try_cast(
        "long"
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column identifying the page that each revisit refers to.

    The payload hash is salted, and the original is chosen in two stages: per salt, then across salts.
    This avoids skew by spreading even the most frequent payload over the tasks.
    """
    page_id = col("page_id").cast("long")
    salted_pages = pages.select(
        page_id,
        coalesce(col("url").cast("string"), lit("about:blank"))
        .cast("binary")
        .alias("url"),
        text_bytes("html").alias("payload"),
        unhex(sha2(text_bytes("html"), 256)).alias("content"),
        pmod(
            xxhash64(page_id, "url"), lit(get_shuffle_partitions(pages.sparkSession))
        ).alias("lane"),
    )
    originals = (
        salted_pages.where(
            page_id.isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        .groupBy("content", "lane")
        .agg(F.min(struct("page_id", "url")).alias("original"))
        .withColumn("original", F.min("original").over(Window.partitionBy("content")))
    )
    original = when(col("original.page_id") != page_id, col("original"))
    joined = salted_pages.join(
        originals.hint("shuffle_hash"), ["content", "lane"], "left"
    )
    return joined.select("page_id", "url", "payload", original.alias("original"))


def _serialize_page(page: dict[str, Any], date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": warc_records.labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return warc_records.serialize_record(
        fields,
        warc_records.build_http_header(len(payload)) + (b"" if original else payload),
    )


def _record_id(page: dict[str, Any]) -> str:
    return (
        f"<{uuid.uuid4().urn}>"
        if page["page_id"] is None
        else f"<{PAGE_URN_PREFIX}{page['page_id']}>"
    )


def _target_uri(page: dict[str, Any]) -> str:
    """Return the page URL, percent-encoding any character that could break a header line."""
    return quote(page["url"], safe=string.punctuation)
