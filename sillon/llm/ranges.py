"""Distributed total ordering, using range partitioning on sampled boundary keys.

Unlike with ``repartitionByRange``, the range number is an ordinary column. Windows and joins can
therefore run within ranges without another shuffle, and a retried task sees the same ranges.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    lpad,
    split,
    struct,
    try_element_at,
    when,
)

from sillon.llm.expressions import bind_once

SAMPLES_PER_RANGE = 32
# Sorts after every hexadecimal digit.
NULL_KEY = "Z"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def number_key(number: Column) -> Column:
    """Encode an integer as an order-preserving string key, nulls last. Keys can be concatenated."""
    unsigned = number.cast("long").bitwiseXOR(lit(-(2**63)))
    return coalesce(lpad(F.hex(unsigned), 16, "0"), lit(NULL_KEY))


def binary_sort_key(value: Column) -> Column:
    """Build a string key that sorts binary values by byte and text by code point, nulls last."""
    return coalesce(concat(F.hex(value), lit("-")), lit(NULL_KEY))


def with_ranges(df: DataFrame, key: Column) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``key`` and a ``range_no`` assigned in key order.

    ``closes_range`` flags rows whose key is the inclusive upper boundary of their range. Only about
    ``SAMPLES_PER_RANGE`` keys per range are collected to the driver, regardless of table size.
    """
    boundaries = _sample_splitters(df, key)
    boundary_array = split(lit(",".join(boundaries)), ",")
    steps = lit(
        [2**power for power in reversed(range(len(boundaries).bit_length() + 1))]
    )

    def count_boundaries_below(search_key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                try_element_at(boundary_array, index + step) < search_key, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return (
        df.select(struct("*").alias("row"), key.alias("key"))
        .withColumn("range_no", bind_once(col("key"), count_boundaries_below))
        .withColumn(
            "closes_range", get(boundary_array, "range_no").eqNullSafe(col("key"))
        )
    )


def partition_by_range(df: DataFrame, key: Column, overlap: bool = False) -> DataFrame:
    """Apply ``with_ranges`` and repartition so that each range is one partition.

    With ``overlap``, each range also gets a copy of the previous range's last row, flagged as
    ``borrowed``, so that ``lag`` within a range finds every row's global predecessor.
    """
    ranged_df = with_ranges(df, key)
    if overlap:
        overlap_flags = when(col("closes_range"), lit([False, True])).otherwise(
            lit([False])
        )
        ranged_df = ranged_df.withColumn("borrowed", explode(overlap_flags))
        ranged_df = ranged_df.withColumn(
            "range_no", col("range_no") + col("borrowed").cast("int")
        )
    return ranged_df.drop("closes_range").repartitionById(
        get_shuffle_partitions(df.sparkSession), "range_no"
    )


def _sample_splitters(df: DataFrame, key: Column) -> list[str]:
    n_ranges = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, n_ranges * SAMPLES_PER_RANGE / max(df.count(), 1))
    sample = sorted(row[0] for row in df.sample(fraction, seed=1).select(key).collect())
    return sorted(
        {sample[len(sample) * i // n_ranges] for i in range(1, n_ranges) if sample}
    )
