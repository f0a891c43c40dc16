"""Statistics by province and crop, and lookups that fall back from narrow scopes to broader ones."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from sillon.domain import DEFAULT_SEASON, INPUTS, LABEL
from sillon.functions import scopes
from sillon.functions.numbers import quantile_sketch, quantile_from_sketch
from sillon.functions.sql import (
    columns,
    comma_join,
    literal,
    to_aliased_columns,
    named_struct,
)
from sillon.operators.joins import lookup_join
from sillon.operators.quantiles import summarize
from sillon.runtime import run_concurrently, precompute


def with_narrowest_scope_stats(
    plots: DataFrame,
    stats_df: DataFrame,
    scope_levels: Sequence[scopes.ScopeLevel],
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Add statistics from the first of ``scope_levels`` that has any, falling back to the global scope.

    ``stats_df`` is a precomputed table keyed by ``scope``. Its global row is inlined as a literal
    to avoid a skewed join on a single key. If the global row is also missing, the statistics
    come from ``defaults``, or are null.
    """
    stat_types = dict(stats_df.drop("scope").dtypes)
    global_row = stats_df.filter(
        f"scope = {scopes.scope_key(scopes.GLOBAL_SCOPE)}"
    ).first()
    fallback_values = global_row.asDict() if global_row else defaults
    fallback_expr = named_struct(
        scope=scopes.scope_key(scopes.GLOBAL_SCOPE),
        **{
            name: f"CAST({literal(fallback_values.get(name))} AS {stat_types[name]})"
            for name in stat_types
        },
    )
    original_cols, candidate_cols = plots.columns, []
    for index, level in enumerate(scope_levels):
        scoped_df = plots.selectExpr("*", f"{scopes.scope_key(level)} AS scope")
        joined_df = lookup_join(scoped_df, stats_df, "scope", "left")
        has_stats = " OR ".join(f"{name} IS NOT NULL" for name in stat_types)
        match_expr = f"if({has_stats}, struct(scope, {comma_join(stat_types)}), NULL) AS _found{index}"
        plots = joined_df.selectExpr(*original_cols, *candidate_cols, match_expr)
        candidate_cols.append(f"_found{index}")
    first_match_expr = (
        f"coalesce({comma_join([*candidate_cols, fallback_expr])}) AS _chosen"
    )
    return plots.selectExpr(*original_cols, first_match_expr).selectExpr(
        *original_cols, "_chosen.*"
    )


def scope_medians(
    harvests: DataFrame, measure: str, scope_levels: Sequence[scopes.ScopeLevel]
) -> DataFrame:
    """Compute the exact median of a measure for each ``scope`` at the given levels and globally."""
    scope_expr = scopes.explode_scopes([*scope_levels, scopes.GLOBAL_SCOPE])
    values_df = harvests.selectExpr(
        f"{scope_expr} AS scope", f"double({measure}) AS value"
    )
    return summarize(
        values_df.select("scope.*", "value"), ["province", "culture"]
    ).selectExpr("struct(province, culture) AS scope", f"q50 AS {measure}")


def scope_sums(
    harvests: DataFrame, measures: Sequence[str], also_by: Sequence[str]
) -> DataFrame:
    """Compute the row count and each measure's sum and count per ``scope``; see ``pooled_mean``."""
    partial_aggs = {"n_rows": "count(*)"}
    for name in measures:
        partial_aggs |= {
            f"sum_{name}": f"sum({name})",
            f"count_{name}": f"count({name})",
        }
    return (
        harvests.groupBy("province", "culture", *also_by)
        .agg(*to_aliased_columns(**partial_aggs))
        .selectExpr(f"{scopes.explode_scopes()} AS scope", *also_by, *partial_aggs)
        .groupBy("scope", *also_by)
        .agg(*to_aliased_columns(**{name: f"sum({name})" for name in partial_aggs}))
    )


def pooled_mean(measure: str) -> str:
    """Build an aggregate expression for a measure's mean over several rows of ``scope_sums``."""
    return f"try_divide(sum(sum_{measure}), sum(count_{measure}))"


def with_segment_profile(plots: DataFrame, harvests: DataFrame) -> DataFrame:
    """Add statistics for each plot's province and crop, falling back to province, then global statistics."""
    means_df = (
        scope_sums(
            harvests, ["rendement_t_ha", "production_totale_t", LABEL], also_by=[]
        )
        .groupBy("scope")
        .agg(
            *to_aliased_columns(
                observations="sum(n_rows)",
                rendement_moyen=pooled_mean("rendement_t_ha"),
                production_moyenne=pooled_mean("production_totale_t"),
                taux_bonne=pooled_mean(LABEL),
            )
        )
    )
    scope_levels = [scopes.PROVINCE_CROP, scopes.PROVINCE]
    profiles_df, rainfall_df = run_concurrently(
        harvests.sparkSession,
        lambda: precompute(means_df),
        lambda: scope_medians(harvests, "pluviometrie_mm", scope_levels),
    )
    stats_df = precompute(
        profiles_df.join(rainfall_df.toDF("scope", "pluie_mediane"), "scope", "left")
    )
    return with_narrowest_scope_stats(
        plots, stats_df, scope_levels, {"observations": 0}
    )


def segment_means(harvests: DataFrame) -> DataFrame:
    """Compute counts and means per province and crop, with constant state per key when streaming."""
    return (
        harvests.filter("province IS NOT NULL AND culture IS NOT NULL")
        .groupBy("province", "culture")
        .agg(
            *to_aliased_columns(
                observations="count(*)",
                n_labelled=f"count({LABEL})",
                pluie_moyenne="avg(pluviometrie_mm)",
                rendement_moyen="avg(rendement_t_ha)",
                production_moyenne="avg(production_totale_t)",
                taux_bonne=f"avg({LABEL})",
            )
        )
    )


def approximate_scope_medians(
    harvests: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Estimate the median rainfall, area and household count for every scope using KLL sketches.

    Each row is added only to the sketch for its province and crop. Broader scopes merge those sketches.
    """
    measures = {
        "pluie_mediane": "pluviometrie_mm",
        "superficie_mediane": "superficie_ha",
        "menages_mediane": "nb_menages",
    }
    sketches = {
        name: quantile_sketch(measure, rank_error) for name, measure in measures.items()
    }
    merged_sketches = {name: f"kll_merge_agg_double({name})" for name in measures}
    return (
        harvests.groupBy("province", "culture")
        .agg(*to_aliased_columns(observations="count(*)", **sketches))
        .selectExpr(
            f"{scopes.explode_scopes()} AS member_of", "observations", *measures
        )
        .groupBy("member_of")
        .agg(*to_aliased_columns(observations="sum(observations)", **merged_sketches))
        .selectExpr(
            f"{scopes.scope_name('member_of')} AS scope",
            "member_of.*",
            "observations",
            *(f"{quantile_from_sketch(name, 0.5)} AS {name}" for name in measures),
        )
    )


def fill_scenario_defaults(scenarios: DataFrame, harvests: DataFrame) -> DataFrame:
    """Complete scenarios with the latest year, the crop's median area and the province's median household count."""
    areas_df, households_df, (latest_year,) = run_concurrently(
        harvests.sparkSession,
        lambda: precompute(scope_medians(harvests, "superficie_ha", [scopes.CROP])),
        lambda: precompute(scope_medians(harvests, "nb_menages", [scopes.PROVINCE])),
        harvests.selectExpr("max(annee)").first,
    )
    enriched_df = with_narrowest_scope_stats(
        scenarios, areas_df, [scopes.CROP], {}
    ).drop("scope")
    enriched_df = with_narrowest_scope_stats(
        enriched_df, households_df, [scopes.PROVINCE], {}
    )
    default_cols = columns(
        nb_menages="int(nb_menages)",
        annee=f"int({literal(latest_year)})",
        saison=literal(DEFAULT_SEASON),
    )
    return enriched_df.withColumns(default_cols).select(
        "scenario_id", "scenario", *INPUTS
    )
