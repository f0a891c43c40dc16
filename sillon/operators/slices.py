"""Filter observations by province, crop and year.

Saved filters are never evaluated against individual observations. Observations are pre-aggregated
to one row per scope and year, and each filter is joined to the scopes it selects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sillon.domain import LABEL
from sillon.functions import scopes
from sillon.functions.sql import to_aliased_columns
from sillon.operators.joins import lookup_join, salted_join
from sillon.operators.ordering import first_rows, merge_sorted_lists
from sillon.operators.segments import pooled_mean, scope_sums
from sillon.runtime import materialize, precompute, num_compute_partitions

PREVIEW_ROWS = 350


def select_slice(
    harvests: DataFrame,
    provinces: Sequence[str],
    crops: Sequence[str],
    year_range: Sequence[int],
) -> DataFrame:
    """Filter rows by province, crop and year range. An empty province or crop list matches all values."""
    filtered_df = harvests.filter(col("annee").between(*year_range))
    for name, allowed_values in (("province", provinces), ("culture", crops)):
        if allowed_values:
            filtered_df = filtered_df.filter(col(name).isin(*allowed_values))
    return filtered_df


def compute_slice_stats(filters: DataFrame, harvests: DataFrame) -> DataFrame:
    """Compute the row count, mean rainfall, mean yield and success rate for each filter."""
    cells_df = scope_sums(
        harvests, ["pluviometrie_mm", "rendement_t_ha", LABEL], also_by=["annee"]
    )
    return (
        _join_filters_to_cells(filters, cells_df)
        .unionByName(filters.select("filter_id"), allowMissingColumns=True)
        .groupBy("filter_id")
        .agg(
            *to_aliased_columns(
                n_rows="coalesce(sum(n_rows), 0)",
                pluie_moyenne=pooled_mean("pluviometrie_mm"),
                rendement_moyen=pooled_mean("rendement_t_ha"),
                taux_bonne=pooled_mean(LABEL),
            )
        )
    )


def preview_slices(
    filters: DataFrame, harvests: DataFrame, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``count`` observations, by ``row_id``, that match each filter."""
    # A row can be in a filter's top N only if it is in the top N for its province, crop and year.
    cell_cols = ["province", "culture", "annee"]
    top_rows_df = materialize(
        first_rows(
            harvests.filter("annee IS NOT NULL"), cell_cols, "row_id", count
        ).drop("rank_no")
    )
    id_lists_df = (
        top_rows_df.groupBy(*cell_cols)
        .agg(*to_aliased_columns(row_ids="sort_array(collect_list(row_id))"))
        .selectExpr(f"{scopes.explode_scopes()} AS scope", "annee", "row_ids")
    )
    cells_df = merge_sorted_lists(id_lists_df, ["scope", "annee"], "row_ids", count)
    partitioned_filters_df = filters.repartition(
        num_compute_partitions(filters.sparkSession), "filter_id"
    )
    top_ids_df = merge_sorted_lists(
        _join_filters_to_cells(partitioned_filters_df, cells_df),
        ["filter_id"],
        "row_ids",
        count,
    )
    preview_ids_df = materialize(top_ids_df).selectExpr(
        "filter_id", "posexplode(row_ids) AS (place, row_id)"
    )
    return salted_join(preview_ids_df, top_rows_df, "row_id").selectExpr(
        "filter_id", "place + 1 AS rank_no", *harvests.columns
    )


def _join_filters_to_cells(filters: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Join each filter to the disjoint (scope, year) cells that it selects."""

    def explode_filter_values(array_col: str) -> str:
        distinct_values = f"array_distinct(array_compact({array_col}))"
        return (
            f"explode(if(array_size({array_col}) > 0, {distinct_values}, array(NULL)))"
        )

    filter_scopes_df = (
        filters.selectExpr("*", f"{explode_filter_values('provinces')} AS province")
        .selectExpr("*", f"{explode_filter_values('cultures')} AS culture")
        .selectExpr(
            "filter_id", "year_from", "year_to", "struct(province, culture) AS scope"
        )
    )
    return lookup_join(filter_scopes_df, precompute(cells_df), "scope").filter(
        "annee BETWEEN year_from AND year_to"
    )
