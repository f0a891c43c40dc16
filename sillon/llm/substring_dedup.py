"""Exact substring deduplication: removes long repeated strings from a corpus by merging suffix orders.

No global index is built. Texts are split into segments so that identical windows have the same
anchor (``minimizers``). An anchor that occurs once cannot cover a repeat, and identical segments are
shuffled once with their copy count. The remaining segments are partitioned by anchor, and each task
merges their Burrows-Wheeler transforms to find the repeated windows (``bwt_merge``). Segments of an
anchor too skewed for one task are split again with a more selective anchor, so no repeat is missed.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    inline,
    isnotnull,
    lit,
    md5,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from sillon.llm import bwt_merge, minimizers
from sillon.llm.arrays import rebatch_by_text_size
from sillon.llm.expressions import select_id_and_bytes
from sillon.llm.ranges import number_key, get_shuffle_partitions
from sillon.llm.scratch import stored
from sillon.operators.joins import salted_join

# Bytes of text segmented and merged at a time, sized so that the arrays stay in the CPU cache.
BLOCK_BYTES = 1 << 16
MERGE_BYTES = 1 << 18
SEGMENTS_PER_ANCHOR = 2048
# Factor by which the anchor reach shrinks when the segments of a skewed anchor are split again.
REACH_REDUCTION = 18


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, segments_per_anchor: int = SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including those within one text, and no match spans two texts. For
    each input row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``[start, end)``,
    and the ``kept`` bytes, which may end mid-character. Null text is treated as empty. Rows count
    separately regardless of id, so a duplicate row is a repeat. Other input columns are ignored.
    """
    # Rows with the same join key have the same text, and therefore the same result.
    key = unhex(md5(concat(number_key(col("doc_id")).cast("binary"), "text")))
    texts = select_id_and_bytes(docs).withColumn("key", key)
    eligible_texts = texts.filter(F.length("text") >= length).select(
        "key", "text", lit(1).cast("long").alias("copies")
    )
    spans = stored(
        _find_repeated_spans(
            eligible_texts, length, length - length // 5, segments_per_anchor
        ),
        "spans",
    )
    return (
        texts.join(spans.hint("shuffle_hash"), "key", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "spans",
            _text_outside_spans().alias("kept"),
        )
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, reach: int, segments_per_anchor: int
) -> DataFrame:
    """Return the repeated ``spans`` of each ``key`` that has any, counting each ``text`` ``copies`` times."""
    occurrences = _segments_with_shared_anchors(texts, length, reach)
    distinct_segments = stored(
        occurrences.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies"),
            count("*").alias("count"),
            F.min(struct("key", "start", "size")).alias("at"),
        ),
        "distinct",
    )
    # At a reach of 1, an anchor is the hash of a whole window and cannot be made more selective.
    segments = stored(
        _with_segment_text(
            distinct_segments, texts, segments_per_anchor if reach > 1 else math.inf
        ),
        "segments",
    )
    bytes_by_skew_flag = dict(segments.groupBy("crowded").sum("size").collect())

    segment_spans = _merge_by_anchor(
        segments.filter("NOT crowded"), bytes_by_skew_flag.get(False, 0), length
    )
    if True in bytes_by_skew_flag:
        skewed_segments = segments.filter("crowded").select(
            col("digest").alias("key"), "text", "copies"
        )
        skewed_spans = _find_repeated_spans(
            skewed_segments,
            length,
            max(reach // REACH_REDUCTION, 1),
            segments_per_anchor,
        )
        segment_spans = segment_spans.union(skewed_spans.select("key", inline("spans")))

    segment_offsets = occurrences.select("digest", "key", col("start").alias("base"))
    occurrence_spans = salted_join(
        segment_offsets,
        stored(segment_spans, "found"),
        "digest",
        key_counts=distinct_segments,
    )
    bound_aggs = (
        sort_array(collect_list(col("base") + col(bound))).alias(f"{bound}s")
        for bound in ("start", "end")
    )
    return (
        occurrence_spans.groupBy("key")
        .agg(*bound_aggs)
        .select("key", _merge_spans(col("starts"), col("ends")).alias("spans"))
    )


def _segments_with_shared_anchors(
    texts: DataFrame, length: int, reach: int
) -> DataFrame:
    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, BLOCK_BYTES):
            segments = minimizers.compute_segments(block["text"], length, reach)
            source_rows = block.select(["key", "copies"]).take(segments.pop("row"))
            yield pa.record_batch(
                {"key": source_rows["key"], "copies": source_rows["copies"], **segments}
            )

    schema = "key BINARY, copies LONG, start INT, size INT, anchor LONG, recurs BOOLEAN, digest BINARY"
    all_segments = stored(texts.mapInArrow(segment_batches, schema), "cuts")
    occurrence_count = col("copies") + col("recurs").cast("int")
    anchor_counts = all_segments.groupBy("anchor").agg(
        F.sum(occurrence_count).alias("total"), count("*").alias("count")
    )
    shared_anchors = stored(anchor_counts.filter("total > 1").drop("total"), "anchors")
    return stored(
        salted_join(
            all_segments,
            shared_anchors.select("anchor"),
            "anchor",
            key_counts=shared_anchors,
        ),
        "occurrences",
    )


def _with_segment_text(
    distinct_segments: DataFrame, texts: DataFrame, segments_per_anchor: float
) -> DataFrame:
    """Look up each distinct segment's ``text`` from one occurrence, and flag skewed anchors as ``crowded``."""
    anchor_counts = distinct_segments.groupBy("anchor").count()
    skewed_anchors = stored(
        anchor_counts.filter(col("count") > segments_per_anchor), "crowds"
    )
    flagged = salted_join(
        distinct_segments.drop("count"),
        skewed_anchors,
        "anchor",
        "left",
        key_counts=skewed_anchors,
    )
    segment_ref = struct(
        "anchor",
        "digest",
        "copies",
        "at.start",
        "at.size",
        isnotnull("count").alias("crowded"),
    )
    refs_by_key = flagged.groupBy("at.key").agg(
        collect_list(segment_ref).alias("wanted")
    )
    segments_with_text = transform(
        "wanted",
        lambda ref: ref.withField("text", substring("text", ref.start + 1, ref.size)),
    )
    return (
        texts.select("key", "text")
        .join(refs_by_key.hint("shuffle_hash"), "key")
        .select(inline(segments_with_text))
    )


def _merge_by_anchor(segments: DataFrame, n_bytes: int, length: int) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("anchor")
        row_idx, start, end = bwt_merge.find_repeated_spans(
            group["text"].combine_chunks(), group["copies"].to_numpy(), length
        )
        return pa.table(
            {
                "digest": group["digest"].take(row_idx),
                "start": start.astype("i4"),
                "end": end.astype("i4"),
            }
        )

    group_no = pmod(xxhash64("anchor"), lit(n_bytes // MERGE_BYTES + 1))
    bucketed = segments.select(
        "anchor", "digest", "copies", "text", group_no.alias("group_no")
    )
    groups = bucketed.repartition(
        get_shuffle_partitions(segments.sparkSession), "group_no"
    ).groupBy("group_no")
    return groups.applyInArrow(merge_group, "digest BINARY, start INT, end INT")


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _text_outside_spans() -> Column:
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", F.length("text"))
    # array_join only accepts strings, and casting to string and back preserves the bytes.
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring("text", start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
