"""Labelled historical observations that predictions are compared with, and their value ranges and search scopes."""

from pyspark.sql import DataFrame

from sillon.domain import CONTINUOUS_COLUMNS, FLAG_COLUMNS, LABEL
from sillon.functions import scopes
from sillon.functions.cleaning import normalize_crop
from sillon.functions.sql import (
    inline_structs,
    columns,
    literal,
    to_aliased_columns,
    named_struct,
)
from sillon.operators.segments import with_narrowest_scope_stats
from sillon.runtime import precompute

# Minimum number of labelled rows a scope needs for similarity search.
MIN_SCOPE_ROWS = 12


def with_canonical_crop(plots: DataFrame) -> DataFrame:
    """Normalise the spelling of maize in the crop column."""
    return plots.withColumns(columns(culture=normalize_crop("culture")))


def filter_labelled(harvests: DataFrame) -> DataFrame:
    """Return the observations with a non-null label, without normalising them."""
    return harvests.filter(f"{LABEL} IS NOT NULL")


def labelled_history(harvests: DataFrame) -> DataFrame:
    """Return the labelled observations with the spelling of maize normalised."""
    return with_canonical_crop(filter_labelled(harvests))


def find_out_of_range_inputs(
    plots: DataFrame, key: str, history: DataFrame
) -> DataFrame:
    """Return one row per plot and continuous input that falls outside the historical min/max range."""
    ranges = history.selectExpr(
        *(f"array(min({name}), max({name}))" for name in CONTINUOUS_COLUMNS)
    )
    checks = [
        named_struct(
            colonne=literal(name),
            given_value=f"double({name})",
            low=f"double({literal(low)})",
            high=f"double({literal(high)})",
        )
        for name, (low, high) in zip(CONTINUOUS_COLUMNS, ranges.first())
    ]
    return plots.selectExpr(key, inline_structs(checks)).filter(
        "given_value NOT BETWEEN low AND high"
    )


def summarize_history_blocks(history: DataFrame) -> DataFrame:
    """Aggregate the history by province and crop.

    Each group has its row count, first row id, each flag's count of 1s minus 0s, and the min, max
    and count of each continuous input.
    """
    return history.groupBy("province", "culture").agg(
        *to_aliased_columns(
            n_rows="count(*)",
            first_row_id="min(row_id)",
            **{
                f"lead_{flag}": f"count_if({flag} = 1) - count_if({flag} = 0)"
                for flag in FLAG_COLUMNS
            },
            **{
                f"{stat}_{name}": f"{stat}({name})"
                for name in CONTINUOUS_COLUMNS
                for stat in ("min", "max", "count")
            },
        )
    )


def searchable_scopes(block_stats: DataFrame) -> DataFrame:
    """Return the row count and flag modes of the global scope and each scope large enough to search."""
    flag_modes = {
        f"usual_{flag}": f"int(sum(lead_{flag}) > 0)" for flag in FLAG_COLUMNS
    }
    return precompute(
        block_stats.selectExpr("*", f"{scopes.explode_scopes()} AS scope")
        .groupBy("scope")
        .agg(*to_aliased_columns(scope_rows="sum(n_rows)", **flag_modes))
        .filter(
            f"scope_rows >= {MIN_SCOPE_ROWS} OR scope = {scopes.scope_key(scopes.GLOBAL_SCOPE)}"
        )
    )


def with_search_scope(plots: DataFrame, scope_stats: DataFrame) -> DataFrame:
    """Add the narrowest of the ``searchable_scopes`` that each plot belongs to."""
    scope_levels = [scopes.PROVINCE_CROP, scopes.CROP, scopes.PROVINCE]
    return with_narrowest_scope_stats(
        plots, scope_stats, scope_levels, {"scope_rows": 0}
    )
