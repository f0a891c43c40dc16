"""Ranks and running totals over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sillon.functions.sql import columns, comma_join, to_aliased_columns


def with_running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    buckets: Sequence[str],
    order: str,
    amounts: Mapping[str, str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add an inclusive running total ``<name>`` and a group total ``<name>_overall`` for each amount.

    A plain window would sort each group in one task. Here rows are sorted only within their bucket,
    and each bucket is offset by the total of the preceding buckets. ``buckets`` are expressions,
    coarsest first, that must be non-decreasing in ``order``. Multiple expressions are nested, which
    also avoids sorting all the buckets in one task. Buckets are distributed over ``num_partitions``
    partitions if given; otherwise the partition count depends on their compressed size.
    """
    if not buckets:
        partition_clause = f"PARTITION BY {comma_join(groups)}" if groups else ""
        running_window = f"{partition_clause} ORDER BY {order} ROWS UNBOUNDED PRECEDING"
        sum_exprs = {}
        for name, amount in amounts.items():
            sum_exprs[name] = f"sum({amount}) OVER ({running_window})"
            sum_exprs[f"{name}_overall"] = f"sum({amount}) OVER ({partition_clause})"
        return rows.withColumns(columns(**sum_exprs))

    # Structs compare null fields as equal, so groups with a null key survive the join below.
    bucket_key = f"_run{len(buckets)}"
    key_exprs = [f"{expr} AS part{i}" for i, expr in enumerate([*groups, *buckets])]
    key_fields = [f"{bucket_key}.part{i}" for i in range(len(key_exprs))]
    rows = rows.selectExpr("*", f"struct({comma_join(key_exprs)}) AS {bucket_key}")

    subtotals = rows.groupBy(bucket_key).agg(
        *to_aliased_columns(
            **{f"_own_{name}": f"sum({amount})" for name, amount in amounts.items()}
        )
    )
    offsets = with_running_totals(
        subtotals,
        groups=key_fields[: len(groups)],
        buckets=key_fields[len(groups) : -1],
        order=key_fields[-1],
        amounts={name: f"_own_{name}" for name in amounts},
    ).selectExpr(
        bucket_key,
        *(f"{name} - _own_{name} AS _before_{name}" for name in amounts),
        *(f"{name}_overall" for name in amounts),
    )

    running_window = (
        f"PARTITION BY {bucket_key} ORDER BY {order} ROWS UNBOUNDED PRECEDING"
    )
    sum_exprs = {
        name: f"_before_{name} + sum({amounts[name]}) OVER ({running_window})"
        for name in amounts
    }
    # Unless num_partitions is set, the window reuses this join's shuffle.
    joined = rows.join(offsets.hint("shuffle_hash"), bucket_key)
    with_totals = (
        joined.repartition(num_partitions, bucket_key) if num_partitions else joined
    ).withColumns(columns(**sum_exprs))
    return with_totals.drop(bucket_key, *(f"_before_{name}" for name in amounts))


def first_rows(
    rows: DataFrame, groups: Sequence[str], order: str, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_no``.

    Spark also applies the limit before the shuffle, so even a very large group shuffles only
    ``count`` rows from each input partition.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {comma_join(groups)} ORDER BY {order})"
    )
    return rows.withColumns(columns(rank_no=rank_expr)).filter(f"rank_no <= {count}")


def merge_sorted_lists(
    rows: DataFrame, groups: Sequence[str], lists: str, count: int
) -> DataFrame:
    """Merge each group's sorted, non-empty ``lists`` into one sorted list of the smallest ``count`` items.

    Only the ``count`` lists with the smallest first elements can contribute, so only those are collected.
    """
    candidates = first_rows(rows, groups, f"{lists}[0]", count)
    merge_expr = f"slice(sort_array(flatten(collect_list({lists}))), 1, {count})"
    return candidates.groupBy(*groups).agg(*to_aliased_columns(**{lists: merge_expr}))


def with_rank(
    rows: DataFrame, groups: Sequence[str], buckets: Sequence[str], order: str
) -> DataFrame:
    """Add ``rank_no``, the 1-based row number within each group. See ``with_running_totals`` for the arguments."""
    return with_running_totals(rows, groups, buckets, order, {"rank_no": "1"}).drop(
        "rank_no_overall"
    )
