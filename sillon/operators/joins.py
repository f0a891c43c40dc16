"""Joins for skewed data, where a single join key may account for a large share of the rows.

Adaptive query execution splits a skewed partition only when the shuffle feeds directly into the
join, and only after one shuffle partition has received all of it. These joins do not rely on it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from sillon.functions.sql import is_in, literal, to_aliased_columns
from sillon.runtime import broadcast_if_small, precompute

ROWS_PER_LANE = 100_000
KEYS_IN_FILTER = 1000
SIEVE_WORDS = 1 << 21


def salted_join(
    rows: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join by salting the skewed keys in ``rows`` and replicating their ``right`` rows for every salt value.

    Unless ``key_counts`` provides the ``count`` of each key, computing it takes an extra scan of ``rows``.
    """
    # Wrap the key in a struct so that null keys are salted too.
    key_struct = f"struct({key}) AS _key"
    counts = (key_counts or rows.groupBy(key).count()).filter(
        f"count > {ROWS_PER_LANE}"
    )
    skewed_keys = precompute(
        counts.selectExpr(key_struct, f"int(ceil(count / {ROWS_PER_LANE})) AS _lanes")
    )
    if skewed_keys.isEmpty():
        return rows.join(right, key, how)

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.selectExpr("*", key_struct).join(
            broadcast_if_small(skewed_keys), "_key", "left"
        )
        return with_salt_counts.selectExpr(*df.columns, f"{salt_expr} AS _lane")

    salted = with_salt(rows, "coalesce(int(pmod(xxhash64(*), _lanes)), 0)")
    replicated = with_salt(right, "explode(sequence(0, coalesce(_lanes, 1) - 1))")
    return salted.join(replicated, [key, "_lane"], how).drop("_lane")


def lookup_join(
    rows: DataFrame, precomputed: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a result of ``precompute``, using a broadcast join if it is small and a salted join otherwise."""
    if precomputed.isLocal():
        return rows.join(broadcast_if_small(precomputed), key, how)
    return salted_join(rows, precomputed, key, how)


def near_keys(stored: DataFrame, precomputed: DataFrame, key: str) -> DataFrame:
    """Prefilter a table on an integer join key, with a predicate that can be pushed down to the scan.

    The predicate is an IN list of the other side's keys if there are few, and their min/max range
    otherwise. A table partitioned or sorted by the key can then prune partitions and row groups.
    """
    keys = [row[0] for row in precomputed.select(key).take(KEYS_IN_FILTER + 1)]
    if len(keys) <= KEYS_IN_FILTER:
        return stored.filter(is_in(key, set(keys)) if keys else "false")
    min_key, max_key = precomputed.selectExpr(f"min({key})", f"max({key})").first()
    return stored.filter(f"{key} BETWEEN {literal(min_key)} AND {literal(max_key)}")


def sieved(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows``, without shuffling them, using a single-hash Bloom filter of the keys in ``others``.

    All matching rows are kept, along with some false positives. The bitmap has at most
    ``SIEVE_WORDS`` words and is broadcast regardless of the number of keys.
    """
    return (
        with_prefilter_flag(rows, others, key).filter("_passed").select(*rows.columns)
    )


def with_prefilter_flag(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Add ``_passed``: true for rows that pass the Bloom filter (see ``sieved``), otherwise false or null."""
    word_index = f"pmod(shiftright(xxhash64({key}), 6), {SIEVE_WORDS})"
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap = others.groupBy(*to_aliased_columns(_word=word_index)).agg(
        *to_aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    joined = rows.selectExpr("*", f"{word_index} AS _word").join(
        broadcast(bitmap), "_word", "left"
    )
    return joined.select(
        *rows.columns, *to_aliased_columns(_passed=f"_bits & {bit_mask} <> 0")
    )
