"""Sort-based exact deduplication, using only built-in Spark functions.

Normalised texts are range-partitioned on sampled splitters. Spark's external sort makes equal texts
adjacent, and each text is compared in full with the previous one. The sort key includes the
tie-breakers, so a very large duplicate group is spread across many ranges and its first row is the
one to keep.

Texts are duplicates if they are identical after removing ASCII whitespace, so null and blank texts
form one group. The row with the most code points is kept, with ties broken by the smallest id
(nulls last). If rows tie on both, exactly one is kept.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lag,
    length,
    lit,
    replace,
    sha2,
    struct,
    substring,
    when,
)

from sillon.llm.expressions import WHITE_SPACE, text_or_empty
from sillon.llm.ranges import binary_sort_key, number_key, partition_by_range
from sillon.runtime import materialize

# Length of the content prefix in a splitter. A digest of the full content is appended, so splitters
# stay short and texts with a common header are still spread across ranges.
SPLITTER_BYTES = 32


def normalize_text(text: Column) -> Column:
    """Remove ASCII whitespace from a text and return its UTF-8 bytes."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text).cast(
        "binary"
    )


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return each input row's ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept``
    flag, and the ``text_sha256`` of its normalised text. Other input columns are ignored.
    """
    run_window = Window.partitionBy("range_no", "run_no")
    runs = materialize(
        _mark_run_starts(docs.select("doc_id", "text"))
        .select(
            "range_no",
            "run_no",
            "row.doc_id",
            "kept",
            sha2("content", 256).alias("text_sha256"),
        )
        .withColumn(
            "run_keeper", F.max(when(col("kept"), col("doc_id"))).over(run_window)
        )
        .withColumn("run_size", count("*").over(run_window))
    )
    return runs.join(
        broadcast(_merge_boundary_groups(runs)), ["range_no", "run_no"], "left"
    ).select(
        "doc_id",
        coalesce("group_keeper", "run_keeper").alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, preserving all input columns regardless of their names."""
    return _mark_run_starts(docs).filter("kept").select("row.*")


def _mark_run_starts(docs: DataFrame) -> DataFrame:
    """Flag rows that differ from the previous row as ``kept``, with their running count in ``run_no``.

    Run 0 of a range therefore continues a group that began in an earlier range.
    """
    content = normalize_text(text_or_empty())
    sort_key = concat(
        binary_sort_key(substring(content, 1, SPLITTER_BYTES)),
        sha2(content, 256),
        number_key(-length(text_or_empty())),
        number_key(col("doc_id")),
    )
    range_window = Window.partitionBy("range_no").orderBy("key", "content")
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partition_by_range(docs, sort_key, overlap=True)
        .withColumn("content", normalize_text(text_or_empty("row.text")))
        .withColumn(
            "kept", ~lag("content").over(range_window).eqNullSafe(col("content"))
        )
        .filter(~col("borrowed"))
        .withColumn("run_no", count_if("kept").over(cumulative_window))
    )


def _merge_boundary_groups(runs: DataFrame) -> DataFrame:
    """Return the full group's kept id and size for runs at range boundaries, at most two rows per range."""
    boundary_runs = runs.groupBy("range_no").agg(
        F.min(struct("run_no", "run_keeper", "run_size")).alias("first"),
        F.max(struct("run_no", "run_keeper", "run_size")).alias("last"),
    )
    group_window = Window.partitionBy("group_no")
    return (
        boundary_runs.select("range_no", inline(array_distinct(array("first", "last"))))
        .withColumn(
            "group_no",
            count_if(col("run_no") > 0).over(Window.orderBy("range_no", "run_no")),
        )
        .select(
            "range_no",
            "run_no",
            F.max("run_keeper").over(group_window).alias("group_keeper"),
            F.sum("run_size").over(group_window).alias("group_size"),
        )
    )
