"""Compute the data quality reports and a release's data profile from shared scans.

One scan aggregates counts and sums, and another builds all histograms; values finer than the buckets
need a second pass. Only box plot whiskers and correlations rescan the data after that, once each.
"""

from typing import Any

from pyspark.sql import DataFrame

from sillon.domain import (
    CATEGORICAL_COLUMNS,
    INPUTS_BY_TYPE,
    LABEL,
    LEAKAGE_COLUMNS,
    NUMERIC_COLUMNS,
    SEED,
)
from sillon.functions.sql import inline_structs, literal, named_struct
from sillon.operators import profiling
from sillon.operators.correlation import correlation_matrix
from sillon.operators.quantiles import QUARTILES, summarize
from sillon.runtime import run_concurrently, materialize, precompute

# Placeholder column name for the histogram of yield by crop.
_YIELD_BY_CROP = "'yield by crop'"


class DataProfile:
    """Summary statistics for a table of observations."""

    def __init__(self, harvests: DataFrame) -> None:
        self._rows = harvests.drop("row_id")
        overall = [
            named_struct(
                colonne=literal(n), culture="string(NULL)", value=f"double({n})"
            )
            for n in NUMERIC_COLUMNS
        ]
        by_crop = named_struct(
            colonne=_YIELD_BY_CROP, culture="culture", value="rendement_t_ha"
        )
        unpivoted = harvests.selectExpr(inline_structs([*overall, by_crop]))
        self._tallies, self._figures = run_concurrently(
            harvests.sparkSession,
            lambda: materialize(
                profiling.tally(
                    self._rows,
                    [*CATEGORICAL_COLUMNS, "annee", "utilisation_engrais", LABEL],
                )
            ),
            lambda: summarize(unpivoted, ["colonne", "culture"], QUARTILES),
        )

    def summary(self) -> DataFrame:
        """Return one row with the dataset size, years, and most notable provinces and crops."""
        return profiling.summarize_dataset(self._tallies)

    def reports(self) -> dict[str, DataFrame]:
        """Return the nine data quality and exploration tables, keyed by name."""
        aggregates = self._tallies
        column_stats = self._figures.filter(f"colonne <> {_YIELD_BY_CROP}")
        yield_stats = precompute(self._figures.filter(f"colonne = {_YIELD_BY_CROP}"))
        means = dict(column_stats.select("colonne", "mean_value").collect())
        return {
            "correlation_matrix": correlation_matrix(
                self._rows, NUMERIC_COLUMNS, means
            ),
            "box_stats": profiling.compute_box_plot_stats(
                self._rows, "culture", "rendement_t_ha", yield_stats
            ),
            "describe_numeric": profiling.describe(column_stats, NUMERIC_COLUMNS),
            "missing_values": profiling.count_missing_values(aggregates),
            "target_distribution": profiling.class_balance(aggregates),
            "mean_yield_by_crop": profiling.rank_groups_by_mean(
                aggregates, "culture", "rendement_t_ha"
            ),
            "mean_rain_by_province": profiling.rank_groups_by_mean(
                aggregates, "province", "pluviometrie_mm"
            ),
            "production_by_year": profiling.sum_by_group(
                aggregates, "annee", "production_totale_t"
            ),
            "success_rate_by_flag": profiling.success_rate(
                aggregates, "utilisation_engrais", "engrais"
            ),
        }

    def sections(self) -> dict[str, Any]:
        """Return the model-independent sections of a release's JSON profile."""
        tables = [
            self.summary(),
            profiling.compute_input_defaults(self._figures),
            profiling.count_missing_values(self._tallies),
            profiling.class_balance(self._tallies),
            profiling.distinct_categories(self._tallies, CATEGORICAL_COLUMNS),
        ]
        arrow_tables = run_concurrently(
            self._rows.sparkSession, *(table.toArrow for table in tables)
        )
        (summary,), (defaults,), missing, balance, categories = (
            table.to_pylist() for table in arrow_tables
        )
        return {
            "roles": {**INPUTS_BY_TYPE, "excluded": LEAKAGE_COLUMNS, "target": LABEL},
            "seed": SEED,
            "summary": summary,
            "missing_values": missing,
            "target_distribution": balance,
            "categories": {
                name: sorted(
                    row["category"] for row in categories if row["colonne"] == name
                )
                for name in CATEGORICAL_COLUMNS
            },
            "defaults": defaults,
        }
