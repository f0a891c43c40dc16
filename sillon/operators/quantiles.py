"""Exact quantiles without collecting a group into one task or shuffling all its values.

Spark's ``percentile`` and ``median`` keep every distinct value of a group in one task's memory.
Here one pass builds a fine-grained histogram to locate the bucket containing each target rank.
Measurements are rarely more precise than the bucket width, so this is usually enough. Otherwise a
second pass ranks the values in those few buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sillon.functions.numbers import magnitude_bucket
from sillon.functions.sql import (
    columns,
    comma_join,
    literal,
    to_aliased_columns,
    named_struct,
)
from sillon.operators.ordering import with_running_totals
from sillon.runtime import broadcast_if_small, precompute

MEDIAN = {"q50": 0.5}
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Splits each bucket into about a million sub-buckets, each spanning about half a million doubles.
FINE_BUCKET_BITS = 34


def long_values(
    rows: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot measures to long format, with the name in ``colonne`` and the ``value`` cast to double."""
    doubles_df = rows.selectExpr(
        *keep, *(f"double({name}) AS {name}" for name in measures)
    )
    return doubles_df.unpivot(list(keep), None, "colonne", "value")


def summarize(
    values_df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float] = MEDIAN,
    copies: str | None = None,
) -> DataFrame:
    """Compute the count, mean, squared deviations, min, max and interpolated quantiles of ``value`` per group.

    Groups with only null values are omitted. ``copies`` names an optional frequency weight column.
    """
    bucketed_df = values_df.filter("value IS NOT NULL").withColumns(
        columns(bucket=magnitude_bucket("value"))
    )
    positions = [
        f"({literal(fraction)} * (n_values - 1))" for fraction in quantiles.values()
    ]
    ranks = [
        f"{round_fn}({position})"
        for position in positions
        for round_fn in ("floor", "ceil")
    ]
    summary_df = precompute(
        _locate_rank_buckets(bucketed_df, group_cols, ranks, copies)
    )
    if summary_df.filter("exists(wanted, one -> one.low < one.high)").isEmpty():
        resolved_df = summary_df.selectExpr("*", "wanted.low AS picks")
    else:
        resolved_df = _with_rank_values(
            summary_df, bucketed_df, group_cols, len(ranks), copies
        )

    def interpolate(index: int) -> str:
        lower = f"picks[{2 * index}]"
        upper = f"picks[{2 * index + 1}]"
        weight = f"{positions[index]} % 1"
        return f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * ({weight}))"

    quantile_exprs = [
        f"{interpolate(index)} AS {name}" for index, name in enumerate(quantiles)
    ]
    return precompute(
        resolved_df.selectExpr("* EXCEPT (wanted, picks)", *quantile_exprs)
    )


def summarize_columns(
    rows: DataFrame,
    measures: Sequence[str],
    quantiles: Mapping[str, float] = MEDIAN,
    copies: str | None = None,
) -> DataFrame:
    """Apply ``summarize`` to several columns in the same scan."""
    return summarize(
        long_values(rows, measures, [copies] if copies else []),
        ["colonne"],
        quantiles,
        copies,
    )


def _moment_aggregates(copies: str | None) -> dict[str, str]:
    """Build aggregate expressions for the count, sum and variance of the values in a bucket."""
    if copies is None:
        return {"size": "count(*)", "mass": "sum(value)", "variance": "var_pop(value)"}
    total_weight = f"sum({copies})"
    first_moment, second_moment = (
        f"sum({copies} * pow(value - bucket, {power})) / {total_weight}"
        for power in (1, 2)
    )
    return {
        "size": total_weight,
        "mass": f"sum({copies} * value)",
        "variance": f"greatest({second_moment} - pow({first_moment}, 2), 0D)",
    }


def _locate_rank_buckets(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    ranks: Sequence[str],
    copies: str | None,
) -> DataFrame:
    """Compute each group's moments and, for each rank, its bucket's value range and its offset in that bucket."""
    histogram_df = bucketed_df.groupBy(*group_cols, "bucket").agg(
        *to_aliased_columns(
            low="min(value)", high="max(value)", **_moment_aggregates(copies)
        )
    )
    cumulative_df = with_running_totals(
        histogram_df, group_cols, [], "bucket", {"seen": "size", "summed": "mass"}
    )
    target_buckets = [
        named_struct(
            low=f"min(if(seen > {rank}, low, NULL))",
            high=f"min(if(seen > {rank}, high, NULL))",
            skip=f"max(if(seen > {rank}, {rank} - (seen - size), NULL))",
        )
        for rank in ranks
    ]
    is_constant = "min(low) = max(high)"
    sum_of_squares = "sum(size * (variance + pow(mass / size - mean, 2)))"
    return (
        cumulative_df.withColumns(
            columns(n_values="seen_overall", mean="summed_overall / seen_overall")
        )
        .groupBy(*group_cols, "n_values")
        .agg(
            *to_aliased_columns(
                mean_value=f"if({is_constant}, min(low), max(mean))",
                squared_deviations=f"if({is_constant}, 0D, {sum_of_squares})",
                min_value="min(low)",
                max_value="max(high)",
                wanted=f"array({comma_join(target_buckets)})",
            )
        )
    )


def _with_rank_values(
    summary_df: DataFrame,
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    n_ranks: int,
    copies: str | None,
) -> DataFrame:
    """Add the value at each target rank by ranking the distinct values in the target buckets."""
    join_key = f"struct({comma_join(group_cols)}) AS key"
    targets_df = (
        broadcast_if_small(summary_df)
        .selectExpr(join_key, "posexplode(wanted) AS (place, one)")
        .selectExpr(
            "key", f"{magnitude_bucket('one.low')} AS bucket", "place", "one.skip"
        )
    )
    counts_df = (
        bucketed_df.selectExpr(join_key, "bucket", "value", f"{copies or 1} AS size")
        .join(targets_df, ["key", "bucket"], "left_semi")
        .groupBy("key", "bucket", "value")
        .agg(*to_aliased_columns(size="sum(size)"))
    )
    sub_buckets = [magnitude_bucket("value", FINE_BUCKET_BITS)]
    ranked_df = with_running_totals(
        counts_df, ["key", "bucket"], sub_buckets, "value", {"seen": "size"}
    )
    rank_value_exprs = comma_join(
        f"min(if(place = {index} AND seen > skip, value, NULL))"
        for index in range(n_ranks)
    )
    rank_values_df = (
        ranked_df.join(targets_df, ["key", "bucket"])
        .groupBy("key")
        .agg(*to_aliased_columns(picks=f"array({rank_value_exprs})"))
    )
    return summary_df.selectExpr("*", join_key).join(rank_values_df, "key").drop("key")
