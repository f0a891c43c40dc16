"""Mixing sources to target weights by systematic sampling, in built-in functions only.

Every document of a source expects the same number of copies: the source's target over its size.
These are summed along the source, one random offset is added, and a document is emitted once for
each integer that its step crosses. Documents are lined up by size, so a source misses its target
by less than its longest document, and each document gets its expectation rounded up or down.

Sizes are in words, 0 for a null text. The null source is a source like any other. A source without
words, or without a positive weight, gives nothing. Repeated rows count as separate documents. The
result depends on the rows and the seed, not on how they are partitioned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    size,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from sillon.llm.expressions import text_or_empty, words
from sillon.llm.ranges import (
    binary_sort_key,
    number_key,
    get_shuffle_partitions,
    with_ranges,
)
from sillon.operators.ordering import with_rank
from sillon.runtime import materialize


@dataclass(frozen=True)
class MixSettings:
    """The size of the mix as a multiple of the corpus, and how often a source may be gone through."""

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 42


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A ``weight`` for each ``source``, dealt from the cycle in code point order, null last."""
    sources = with_ranges(
        materialize(docs.select("source").distinct()), binary_sort_key(col("source"))
    )
    place = ((col("rank_no") - 1) % len(cycle)).cast("int")
    weight = lit([float(weight) for weight in cycle])[place]
    return with_rank(sources, [], ["range_no"], "key").select(
        "row.source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Per input row: ``doc_id``, ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    ``weights`` has a ``source`` and a ``weight``; repeats add up. No text is shuffled.
    """
    return _with_copy_counts(docs, weights, settings, "row.doc_id").withColumnRenamed(
        "carried", "doc_id"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """The mix itself: every input row, with all its columns whatever their names, once per copy."""
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return (
        _with_copy_counts(docs, weights, settings, "row")
        .select("carried", repeats)
        .select("carried.*")
    )


def _with_copy_counts(
    docs: DataFrame, weights: DataFrame, settings: MixSettings, carried: str
) -> DataFrame:
    source = binary_sort_key(col("source"))
    key = concat(
        *map(
            number_key, (xxhash64(source), size(words(text_or_empty())), col("doc_id"))
        )
    )
    lined_up = with_ranges(docs, key).select(
        col(carried).alias("carried"),
        "key",
        "range_no",
        binary_sort_key(col("row.source")).alias("source_key"),
        # The size is read back from the key, which spares counting the words twice.
        conv(substring("key", 25, 8), 16, 10).cast("long").alias("size"),
    )

    # A stretch is the part of one source within one range, so a huge source has many. Each gets a
    # heading row, without a key, that tells its documents where in the source they stand.
    stretch = ["range_no", "source_key"]
    stretches = materialize(
        lined_up.groupBy(stretch).agg(
            count("*").alias("n"), F.sum("size").alias("size")
        )
    )
    earlier = F.sum("n").over(
        Window.partitionBy("source_key").orderBy("range_no")
    ) - col("n")
    headings = stretches.join(
        _allocate_budget(stretches, weights, settings), "source_key"
    ).select(
        *stretch,
        struct("source_size", "target", earlier.alias("n_earlier")).alias("heading")
    )
    in_stretch = (
        Window.partitionBy(stretch)
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = (
        lined_up.unionByName(headings, allowMissingColumns=True)
        .repartitionById(get_shuffle_partitions(docs.sparkSession), "range_no")
        .withColumns(
            {
                "heading": first("heading").over(in_stretch),
                "place": count("key").over(in_stretch),
            }
        )
        .filter("place > 0")
        .select("carried", "size", "source_key", "heading.*", "place")
    )

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    place = col("n_earlier") + col("place")
    offset = pmod(xxhash64(lit(settings.seed), "source_key"), lit(2**16)) / 2**16
    copies = floor(offset + rate * place) - floor(offset + rate * (place - 1))
    return placed.select(
        "carried", "size", "source_size", "target", copies.alias("copies")
    )


def _allocate_budget(
    stretches: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Share the budget by weight, and share again what the full sources cannot take."""
    by_source = weights.groupBy(binary_sort_key(col("source")).alias("source_key"))
    sources = materialize(
        stretches.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
        .withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
        .withColumn("room", col("source_size") * float(settings.max_epochs))
    )

    # The words per unit of weight only rise, and stop rising once no further source fills up.
    level = 0.0
    while True:
        full = col("room") <= col("weight") * level
        left = F.sum("source_size") * settings.budget - F.sum(
            when(full, col("room")).otherwise(0.0)
        )
        raised = sources.agg(
            try_divide(left, F.sum(when(~full, col("weight"))))
        ).first()[0]
        if raised is None or raised <= level:
            return sources.withColumn("target", least("room", col("weight") * level))
        level = raised
