"""Data quality and exploratory profiling tables.

Most functions read pre-aggregated input: the output of ``tally`` or statistics from ``quantiles``.
One aggregate can therefore feed many tables, and the raw data is scanned only to build the aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sillon.domain import DEFAULT_SEASON, FLAG_COLUMNS, LABEL
from sillon.functions.labels import class_name
from sillon.functions.numbers import (
    percentage,
    quantile_sketch,
    round_even,
    quantile_from_sketch,
)
from sillon.functions.sql import (
    inline_structs,
    literal,
    to_aliased_columns,
    named_struct,
)
from sillon.operators.joins import lookup_join
from sillon.operators.ordering import with_rank
from sillon.operators.quantiles import QUARTILES, long_values
from sillon.operators.segments import pooled_mean

WHISKER_IQR_MULTIPLIER = 1.5


def tally(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, each column's non-null count and each numeric column's sum per group.

    Spark prunes any aggregates that the downstream query does not use.
    """
    counts = {f"count_{name}": f"count({name})" for name in df.columns}
    sums = {
        f"sum_{name}": f"sum({name})"
        for name, dtype in df.dtypes
        if dtype in ("int", "double")
    }
    return df.groupBy(*group_cols).agg(
        *to_aliased_columns(n_rows="count(*)", **counts, **sums)
    )


def count_missing_values(agg_df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values in each column."""
    null_counts = [
        named_struct(
            colonne=literal(name),
            nb_manquants=f"coalesce(sum(n_rows - count_{name}), 0)",
            pct_manquants=percentage(f"sum(n_rows - count_{name})", "sum(n_rows)"),
        )
        for name in _aggregated_column_names(agg_df)
    ]
    return agg_df.selectExpr(inline_structs(null_counts))


def describe(stats_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample stddev, min, max and quartiles from precomputed statistics."""
    return pad_missing_column_stats(stats_df, measures).selectExpr(
        "colonne",
        "coalesce(n_values, 0) AS n_values",
        "mean_value",
        "sqrt(try_divide(squared_deviations, n_values - 1)) AS std_value",
        "min_value",
        "q25",
        "q50",
        "q75",
        "max_value",
    )


def describe_approximately(
    df: DataFrame, measures: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return the exact count, min and max, with quartiles from fixed-size sketches to avoid a shuffle."""
    stat_exprs = [
        named_struct(
            colonne=literal(name),
            n_values=f"count({name})",
            min_value=f"double(min({name}))",
            sketch=quantile_sketch(name, rank_error),
            max_value=f"double(max({name}))",
        )
        for name in measures
    ]
    quartiles = to_aliased_columns(
        **{
            name: quantile_from_sketch("sketch", fraction)
            for name, fraction in QUARTILES.items()
        }
    )
    sketches_df = df.selectExpr(inline_structs(stat_exprs))
    return sketches_df.select(
        "colonne", "n_values", "min_value", *quartiles, "max_value"
    )


def compute_moments(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the column statistics that need only constant state and so support streaming."""
    return (
        long_values(df, measures)
        .groupBy("colonne")
        .agg(
            *to_aliased_columns(
                nb_manquants="count(*) - count(value)",
                n_values="count(value)",
                mean_value="avg(value)",
                std_value="stddev_samp(value)",
                min_value="min(value)",
                max_value="max(value)",
            )
        )
    )


def class_balance(agg_df: DataFrame) -> DataFrame:
    """Return the count and percentage of good, bad and unlabelled rows, ranked by descending count."""
    class_counts_df = agg_df.groupBy(LABEL).agg(
        *to_aliased_columns(effectif="sum(n_rows)")
    )
    return class_counts_df.selectExpr(
        f"{class_name(LABEL)} AS libelle",
        f"{LABEL} AS classe",
        "effectif",
        f"{percentage('effectif', 'sum(effectif) OVER ()')} AS pourcentage",
        f"row_number() OVER (ORDER BY effectif DESC, {class_name(LABEL)}) AS rank_no",
    )


def rank_groups_by_mean(agg_df: DataFrame, group_col: str, measure: str) -> DataFrame:
    """Rank groups by descending mean, nulls last. Ties at nine decimal places are broken by name."""
    means_df = agg_df.groupBy(group_col).agg(
        *to_aliased_columns(**{measure: pooled_mean(measure)})
    )
    order_by = f"{round_even(measure, 9)} DESC NULLS LAST, {group_col} NULLS LAST"
    return means_df.selectExpr(
        f"row_number() OVER (ORDER BY {order_by}) AS rank_no", group_col, measure
    )


def sum_by_group(agg_df: DataFrame, group_col: str, measure: str) -> DataFrame:
    """Sum a measure for each non-null key, returning 0 for keys with no values."""
    total = to_aliased_columns(**{measure: f"coalesce(sum(sum_{measure}), 0D)"})
    return agg_df.filter(f"{group_col} IS NOT NULL").groupBy(group_col).agg(*total)


def success_rate(agg_df: DataFrame, flag_col: str, practice: str) -> DataFrame:
    """Compute the good harvest rate with and without a practice, ignoring null flags and labels."""
    return (
        agg_df.filter(f"{flag_col} IS NOT NULL AND count_{LABEL} > 0")
        .groupBy(flag_col)
        .agg(
            *to_aliased_columns(
                libelle=f"concat(if({flag_col} = 1, 'Avec ', 'Sans '), {literal(practice)})",
                n_rows=f"sum(count_{LABEL})",
                taux_bonne=pooled_mean(LABEL),
            )
        )
    )


def compute_box_plot_stats(
    df: DataFrame, group_col: str, measure: str, quartiles_df: DataFrame
) -> DataFrame:
    """Add whiskers and an outlier count to the precomputed quartiles of each non-null key."""
    values_df = df.selectExpr(group_col, f"{measure} AS value")
    fence_offset = f"{literal(WHISKER_IQR_MULTIPLIER)} * (q75 - q25)"
    within_fences = f"value BETWEEN {round_even(f'q25 - {fence_offset}', 9)} AND {round_even(f'q75 + {fence_offset}', 9)}"
    return (
        lookup_join(values_df, quartiles_df, group_col)
        .groupBy(group_col, "n_values", *QUARTILES)
        .agg(
            *to_aliased_columns(
                whisker_low=f"min(if({within_fences}, value, NULL))",
                whisker_high=f"max(if({within_fences}, value, NULL))",
                n_outliers=f"count_if(NOT {within_fences})",
            )
        )
    )


def distinct_categories(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of each categorical column as ``category``."""
    unpivoted_df = df.select(*categorical_cols).unpivot(
        [], list(categorical_cols), "colonne", "category"
    )
    return unpivoted_df.filter("category IS NOT NULL").distinct()


def vocabulary(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Index the distinct values of each categorical column in code point order."""
    ranked_df = with_rank(
        distinct_categories(df, categorical_cols),
        ["colonne"],
        ["left(category, 3)"],
        "category",
    )
    return ranked_df.selectExpr("colonne", "category", "int(rank_no) AS rank_no")


def compute_input_defaults(stats_df: DataFrame) -> DataFrame:
    """Build one row of default inputs from precomputed statistics: the latest year, medians and flag modes."""

    def stat_expr(statistic: str, name: str) -> str:
        return f"max(if(colonne = {literal(name)}, {statistic}, NULL))"

    continuous_cols = (
        "altitude_m",
        "pluviometrie_mm",
        "temperature_moy_c",
        "superficie_ha",
    )
    return stats_df.agg(
        *to_aliased_columns(
            annee=f"int({stat_expr('max_value', 'annee')})",
            saison=literal(DEFAULT_SEASON),
            **{name: stat_expr("q50", name) for name in continuous_cols},
            **{
                name: f"int({stat_expr('mean_value', name)} > 0.5)"
                for name in FLAG_COLUMNS
            },
            nb_menages=f"int({stat_expr('q50', 'nb_menages')})",
        )
    )


def summarize_dataset(agg_df: DataFrame) -> DataFrame:
    """Return one row: size, year range, province and crop counts, best and worst crops, and wettest province."""
    grouped_df = agg_df.groupingSets(
        [["province"], ["culture"]], "province", "culture"
    ).agg(
        *to_aliased_columns(
            per_province="grouping(province) = 0",
            n_rows="sum(n_rows)",
            n_labelled=f"sum(count_{LABEL})",
            year_min="min(annee)",
            year_max="max(annee)",
            mean_yield=round_even(pooled_mean("rendement_t_ha"), 9),
            mean_rain=round_even(pooled_mean("pluviometrie_mm"), 9),
        )
    )

    def argmin_expr(score: str, name: str) -> str:
        not_null = f"{score} IS NOT NULL AND {name} IS NOT NULL"
        return f"min(if({not_null}, {named_struct(score=score, name=name)}, NULL)).name"

    return grouped_df.agg(
        *to_aliased_columns(
            n_rows="coalesce(sum(if(per_province, n_rows, 0)), 0)",
            n_columns=literal(len(_aggregated_column_names(agg_df))),
            n_labelled="coalesce(sum(if(per_province, n_labelled, 0)), 0)",
            year_min="min(year_min)",
            year_max="max(year_max)",
            n_provinces="count(province)",
            n_cultures="count(culture)",
            best_crop=argmin_expr("-mean_yield", "culture"),
            worst_crop=argmin_expr("mean_yield", "culture"),
            wettest_province=argmin_expr("-mean_rain", "province"),
        )
    )


def pad_missing_column_stats(
    stats_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Return the statistics of each requested ``colonne``, with nulls for those missing from ``stats_df``."""
    names_df = stats_df.sparkSession.sql(
        f"SELECT explode({literal(column_names)}) AS colonne"
    )
    return names_df.join(stats_df, "colonne", "left")


def _aggregated_column_names(agg_df: DataFrame) -> list[str]:
    return [
        name.removeprefix("count_")
        for name in agg_df.columns
        if name.startswith("count_")
    ]
