"""Blend model probabilities with the historical outcomes of identical or similar plots."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame

from sillon.domain import DEFAULT_ROLES, INPUTS, LABEL, Roles
from sillon.functions.labels import class_name, risk_level, prediction_label
from sillon.functions.sql import (
    columns,
    case_when,
    comma_join,
    literal,
    to_aliased_columns,
    named_struct,
)
from sillon.operators.cells import CellSizes
from sillon.operators.copies import DistinctPlots
from sillon.operators.exact_match import (
    first_matches,
    with_exact_matches,
    with_grid_key,
)
from sillon.operators.history import labelled_history
from sillon.operators.joins import near_keys, salted_join, sieved
from sillon.operators.neighbours import NEIGHBOURS, NeighbourIndex, explode_neighbours
from sillon.operators.scoring import (
    SELECTED_MODEL_PROBABILITY,
    MEAN_PROBABILITY,
    Models,
    with_votes,
)
from sillon.runtime import (
    SHUFFLE_FILE_CLEANUP_KEY,
    run_concurrently,
    materialize,
    precompute,
    setting,
)

# (maximum mean distance, history weight, name) for each fit grade.
FIT_GRADES = ((0.20, 0.5, "Forte"), (0.45, 0.4, "Moyenne"))
POOR_FIT_GRADE = (0.3, "Faible")

MAX_DISPLAYED_MATCHES = 10


class History:
    """Labelled observations with a lazily built nearest-neighbour index.

    Plots are compared on the inputs in ``roles`` and anchored to ``count`` neighbours.
    """

    def __init__(
        self,
        harvests: DataFrame,
        sizes: CellSizes = CellSizes(),
        roles: Roles = DEFAULT_ROLES,
        count: int = NEIGHBOURS,
    ) -> None:
        self.cases = labelled_history(harvests)
        self._sizes = sizes
        self._roles = roles
        self._count = count

    @cached_property
    def index(self) -> NeighbourIndex:
        """The nearest-neighbour search index."""
        return NeighbourIndex.build(self.cases, self._roles, self._count, self._sizes)

    def exact_matches(self, plots: DataFrame) -> DataFrame:
        """Add the count, success rate and first row ID of each plot's exact matches."""
        distinct = DistinctPlots(plots, self._roles)
        matched = with_exact_matches(
            distinct.rows, self._cases_for(distinct), self._roles
        )
        return distinct.attach(
            matched.select("plot", "n_matches", "match_rate", "first_row_id")
        )

    def with_evidence(
        self, plots: DataFrame, k_values: Sequence[int] = ()
    ) -> DataFrame:
        """Add each plot's historical evidence and its blending weight.

        Exact matches take precedence, so the neighbour search only runs for unmatched plots.
        Given smaller neighbour counts in ``k_values``, a single search yields one row per plot and ``k``.
        """
        distinct, matched = self._match_while_indexing(plots, with_exact_matches)
        summary = (
            f"array({comma_join(map(_neighbour_stats, k_values or [self._count]))})"
        )
        nearest = self.index.nearest(matched.filter("n_matches = 0"), summary=summary)
        exact = matched.filter("n_matches > 0").selectExpr(
            "plot", "n_matches AS _n_matches", "match_rate AS _match_rate"
        )
        results = exact.unionByName(
            nearest.selectExpr("plot", "neighbours AS _near"), allowMissingColumns=True
        )
        k_expr = (
            f"posexplode({literal(k_values)}) AS (_place, k)"
            if k_values
            else "0 AS _place"
        )
        rate = "_near[_place].rate"
        distance = "_near[_place].distance"

        def blended_evidence(weight: float, grade: str) -> str:
            return _evidence_struct(rate, distance, weight, "blended", grade)

        evidence = case_when(
            [
                (
                    "_n_matches > 0",
                    _evidence_struct("_match_rate", "0", 1.0, "exact_match", "Exacte"),
                ),
                (f"{rate} IS NULL", _NO_EVIDENCE),
                *(
                    (f"{distance} <= {literal(cutoff)}", blended_evidence(*fit))
                    for cutoff, *fit in FIT_GRADES
                ),
            ],
            otherwise=blended_evidence(*POOR_FIT_GRADE),
        )
        enriched = (
            distinct.attach(results, "left")
            .selectExpr("*", k_expr)
            .withColumns(columns(_fields=evidence))
        )
        return enriched.select("*", "_fields.*").drop(
            "_n_matches", "_match_rate", "_near", "_place", "_fields"
        )

    def nearest_cases(
        self, plots: DataFrame, key: str, reach: float = 1.0
    ) -> DataFrame:
        """Return one row per plot and nearest neighbour; see ``NeighbourIndex.nearest``."""
        distinct, index = run_concurrently(
            plots.sparkSession,
            lambda: DistinctPlots(plots, self._roles),
            lambda: self.index,
        )
        return explode_neighbours(
            distinct.attach(index.nearest(distinct.rows, reach)), key
        )

    def supporting_cases(self, plots: DataFrame, key: str) -> DataFrame:
        """Return each plot's first exact matches, falling back to its nearest neighbours."""
        distinct, exact = self._match_while_indexing(
            plots, partial(first_matches, count=MAX_DISPLAYED_MATCHES)
        )
        unmatched = distinct.rows.join(exact, "plot", "left_anti")
        nearest = explode_neighbours(self.index.nearest(unmatched), "plot")
        rank_cols = ["plot", "rank_no", "row_id"]
        matches = exact.selectExpr(
            *rank_cols, "true AS is_exact", "0D AS distance"
        ).unionByName(nearest.selectExpr(*rank_cols, "false AS is_exact", "distance"))
        matches = materialize(matches)
        candidate_cases = sieved(self._cases_for(distinct), matches, "row_id")
        plot_matches = distinct.attach(matches).select(
            key, *matches.drop("plot").columns
        )
        return salted_join(materialize(plot_matches), candidate_cases, "row_id")

    def _cases_for(self, distinct: DistinctPlots) -> DataFrame:
        """Return a superset of the cases relevant to these plots, with their ``grid_key``."""
        return with_grid_key(self.cases, self._roles)

    def _match_while_indexing(
        self,
        plots: DataFrame,
        match_fn: Callable[[DataFrame, DataFrame, Roles], DataFrame],
    ) -> tuple[DistinctPlots, DataFrame]:
        """Deduplicate the plots and apply ``match_fn`` while the index builds concurrently."""

        def find_matches() -> tuple[DistinctPlots, DataFrame]:
            distinct = DistinctPlots(plots, self._roles)
            return distinct, materialize(
                match_fn(distinct.rows, self._cases_for(distinct), self._roles)
            )

        matches, _ = run_concurrently(
            plots.sparkSession, find_matches, lambda: self.index
        )
        return matches


class IndexedHistory(History):
    """A history with a prebuilt index, whose cases are stored by root with their grid key."""

    def __init__(self, cases: DataFrame, index: NeighbourIndex) -> None:
        super().__init__(cases, index.sizes, index.roles, index.count)
        self.index = index

    def _cases_for(self, distinct: DistinctPlots) -> DataFrame:
        return near_keys(
            self.cases, precompute(self.index.roots_in_scope(distinct.rows)), "root"
        )


def blend_probabilities(df: DataFrame, model_probability: str) -> DataFrame:
    """Add ``model_probability`` and ``final_probability``, its weighted mean with the historical probability."""
    history_term = "history_weight * coalesce(historical_probability, 0)"
    return df.selectExpr("*", f"{model_probability} AS model_probability").selectExpr(
        "*",
        f"(1 - history_weight) * model_probability + {history_term} AS final_probability",
    )


def anchor_requests(requests: DataFrame, models: Models, history: History) -> DataFrame:
    """Score requests with all models and blend each request's selected model probability with history."""
    return blend_probabilities(
        history.with_evidence(models.score(requests)), SELECTED_MODEL_PROBABILITY
    )


def score_batch(
    plots: DataFrame, models: Models, history: History, threshold: float
) -> DataFrame:
    """Score plots, add model votes, blend the mean probability with history and assign a risk level.

    Plots that are already labelled keep their observed outcome and skip the history lookup.
    """
    if LABEL not in plots.columns:
        plots = plots.withColumns(columns(**{LABEL: "int(NULL)"}))
    scored = models.score(plots)
    observed_evidence = _evidence_struct(LABEL, "NULL", 1.0, "observed", None)
    observed = _flatten_struct(
        scored.filter(f"{LABEL} IS NOT NULL"), scored.columns, observed_evidence
    )
    estimated = history.with_evidence(scored.filter(f"{LABEL} IS NULL"))
    voted = with_votes(observed.unionByName(estimated), literal(threshold))
    return (
        blend_probabilities(voted, "mean_probability")
        .withColumns(
            columns(
                prediction_conforme_donnees=prediction_label(
                    "final_probability", literal(threshold)
                ),
                cible_observee=class_name(LABEL, missing=None),
                niveau_risque=risk_level("final_probability"),
            )
        )
        .withColumnsRenamed(
            {
                "mean_probability": "prob_bonne_moyenne_modeles",
                "consensus_prediction": "consensus_prediction_modeles",
                "final_probability": "prob_bonne_moyenne",
            }
        )
    )


def backtest(
    held_out: DataFrame, models: Models, history: History, threshold: float
) -> DataFrame:
    """Compare correct model-only and blended predictions for each fit grade."""

    def count_correct(probability: str) -> str:
        return f"count_if(int({probability} >= {literal(threshold)}) = {LABEL})"

    scored = models.score(held_out.select(LABEL, *INPUTS))
    return (
        blend_probabilities(history.with_evidence(scored), MEAN_PROBABILITY)
        .groupBy("conformite_csv")
        .agg(
            *to_aliased_columns(
                n_rows="count(*)",
                n_good=f"sum({LABEL})",
                mean_model="avg(model_probability)",
                mean_final="avg(final_probability)",
                n_right_model=count_correct("model_probability"),
                n_right_final=count_correct("final_probability"),
            )
        )
    )


def compare_settings(
    held_out: DataFrame,
    models: Models,
    history_df: DataFrame,
    role_sets: Mapping[str, Roles | None],
    k_values: Sequence[int],
    threshold: float,
) -> DataFrame:
    """Compute the error counts and Brier score of anchoring to ``history_df`` for each role set and ``k``.

    A role set of None disables anchoring and has ``k`` = 0. Every setting gets a row, even for empty input.
    """
    spark = held_out.sparkSession
    scored = materialize(models.score(held_out.select(LABEL, *INPUTS)))

    def predict(name: str, roles: Roles | None) -> DataFrame:
        if roles:
            enriched = History(
                history_df, roles=roles, count=max(k_values)
            ).with_evidence(scored, k_values)
        else:
            enriched = _flatten_struct(
                scored.selectExpr("*", "0 AS k"), [*scored.columns, "k"], _NO_EVIDENCE
            )
        placeholders = spark.sql(
            f"SELECT explode({literal(k_values if roles else [0])}) AS k"
        )
        blended = blend_probabilities(enriched, MEAN_PROBABILITY).unionByName(
            placeholders, allowMissingColumns=True
        )
        return blended.selectExpr(
            f"{literal(name)} AS roles",
            "k",
            LABEL,
            "source_conformite",
            "final_probability",
        )

    predicted_good = f"final_probability >= {literal(threshold)}"
    aggregates = to_aliased_columns(
        n_rows=f"count({LABEL})",
        n_exact="count_if(source_conformite = 'exact_match')",
        false_positives=f"count_if({predicted_good} AND {LABEL} = 0)",
        false_negatives=f"count_if(NOT {predicted_good} AND {LABEL} = 1)",
        mean_final="avg(final_probability)",
        brier=f"avg(pow(final_probability - {LABEL}, 2))",
    )
    # Run the searches sequentially with shuffle cleanup so that shuffle files do not accumulate on disk.
    with setting(spark, SHUFFLE_FILE_CLEANUP_KEY, "true"):
        results = [
            precompute(predict(*entry).groupBy("roles", "k").agg(*aggregates))
            for entry in role_sets.items()
        ]
    return reduce(DataFrame.union, results)


def _neighbour_stats(count: int) -> str:
    """Build a struct of the success ``rate`` and mean ``distance`` of the first ``count`` neighbours."""
    size = f"least(array_size(neighbours), {count})"
    n_good = f"array_size(array_remove(slice(neighbours.{LABEL}, 1, {count}), 0))"

    # Distances have nine decimals. Summing them as whole numbers keeps the grade cutoffs exact;
    # only distances that would overflow use a coarser scale.
    def mean(scale: str) -> str:
        total = f"aggregate(slice(neighbours.distance, 1, {count}), 0D, (total, one) -> total + rint(one * {scale}))"
        return f"{total} / {size} / {scale}"

    distance = f"if(neighbours[0].distance < 1e290, {mean('1e9')}, {mean('1e-9')})"
    return named_struct(rate=f"{n_good} / {size}", distance=distance)


def _evidence_struct(
    rate: str, distance: str, weight: float, source: str, grade: str | None
) -> str:
    return named_struct(
        historical_probability=f"double({rate})",
        mean_distance=f"double({distance})",
        history_weight=literal(weight),
        source_conformite=literal(source),
        conformite_csv=f"string({literal(grade)})",
    )


_NO_EVIDENCE = _evidence_struct("NULL", "NULL", 0.0, "model_only", "Non disponible")


def _flatten_struct(
    df: DataFrame, keep_cols: Sequence[str], struct_expr: str
) -> DataFrame:
    return df.selectExpr(*keep_cols, f"{struct_expr} AS _fields").select(
        *keep_cols, "_fields.*"
    )
