"""Document fingerprints as bottom-k sketches, in built-in functions only.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's word shingles. The
sketches of parts merge into that of their union, and they estimate resemblance, containment and
the number of distinct shingles. Every figure is exact while the sets hold fewer than ``k`` shingles.

A text of fewer words than a shingle is one shingle. A null or blank text has the empty sketch,
which resembles another empty sketch fully and is contained in any sketch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lpad,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from sillon.llm.expressions import bind_once, text_or_empty, words
from sillon.operators.ordering import first_rows

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
# A long text is sketched part by part, so that no more hashes than these are sorted at once.
SHINGLES_PER_PART = 4096


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text's shingles of ``width`` words."""
    nothing = array().cast("array<bigint>")

    def of_words(tokens: Column) -> Column:
        last = greatest(size(tokens) - (width - 1), lit(1))

        def add_part(so_far: Column, first: Column) -> Column:
            starts = sequence(first, least(first + (SHINGLES_PER_PART - 1), last))
            return merge_sketches(
                so_far,
                transform(starts, lambda at: xxhash64(F.slice(tokens, at, width))),
                k,
            )

        parts = sequence(lit(1), last, lit(SHINGLES_PER_PART))
        return when(size(tokens) > 0, aggregate(parts, nothing, add_part)).otherwise(
            nothing
        )

    return bind_once(words(text), of_words)


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of two sketched sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity: the share of the union's sketch that both sides hold."""
    return bind_once(
        merge_sketches(left, right, k),
        lambda union: _overlap_ratio(union, array_intersect(left, right), 1.0),
    )


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too.

    Only hashes within the reach of ``whole``'s sketch tell anything. The result is null when a
    part is so much smaller than the whole that it has none there.
    """
    reach = coalesce(get(whole, k - 1), lit(2**63 - 1))
    comparable = F.filter(part, lambda value: value <= reach)
    return when(size(part) == 0, 1.0).otherwise(
        bind_once(comparable, lambda some: _overlap_ratio(some, whole, None))
    )


def estimate_cardinality(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated size of the sketched set, from how far into the hash space the sketch reaches."""
    reach = get(hashes, k - 1).cast("double") / 2.0**64 + 0.5
    return coalesce(try_divide(lit(k - 1), reach), size(hashes).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """A sketch as sixteen hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def with_fingerprints(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Add to every row its ``sketch`` and estimated ``n_shingles``, replacing columns of those names."""
    sketched = docs.withColumn("sketch", sketch(text_or_empty(), k, width))
    return sketched.withColumn("n_shingles", estimate_cardinality(col("sketch"), k))


def merge_fingerprints(
    parts: DataFrame, by: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """One ``sketch`` per group, such as a source or the pages of a book. Null keys form a group too.

    No task gathers more than ``k`` hashes of a group from each partition, however large the group.
    """
    hashes = parts.select(
        struct(*by).alias("whole"), explode_outer("sketch").alias("hash")
    ).distinct()
    lowest = first_rows(hashes, ["whole"], "hash NULLS LAST", k)
    merged = lowest.groupBy("whole").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select("whole.*", "sketch")


def _overlap_ratio(sample: Column, members: Column, if_empty: float | None) -> Column:
    return coalesce(
        try_divide(size(array_intersect(sample, members)), size(sample)), lit(if_empty)
    )
