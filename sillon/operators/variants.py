"""What-if analysis: expand each request into variants with modified inputs and score them in one pass."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sillon.domain import PROBABILITY_COLUMNS
from sillon.functions.labels import risk_level, prediction_label
from sillon.functions.numbers import round_even
from sillon.functions.sql import (
    inline_structs,
    columns,
    literal,
    to_aliased_columns,
    named_struct,
)
from sillon.operators.anchoring import History, blend_probabilities
from sillon.operators.scoring import SELECTED_MODEL_PROBABILITY, Models
from sillon.runtime import num_compute_partitions

# Maps input columns to SQL expressions for their new values.
Change = Mapping[str, str]


def _shift_input(name: str, delta: str) -> Change:
    """Add ``delta`` to an input, clamping negative results to zero. Nulls stay null."""
    return {name: f"if({name} + {delta} < 0, 0D, {name} + {delta})"}


_MORE_RAIN = {"pluviometrie_mm": "pluviometrie_mm + 100"}
_FERTILISED = {"utilisation_engrais": "1"}
_IRRIGATED = {"acces_irrigation": "1"}

# Report labels for the baseline, the single-input changes and the interventions.
BASELINE_LABEL = "Situation actuelle"
SINGLE_CHANGES = {
    "Pluie +100 mm": _MORE_RAIN,
    "Pluie -100 mm": _shift_input("pluviometrie_mm", "-100"),
    "Temperature +1 C": {"temperature_moy_c": "temperature_moy_c + 1"},
    "Temperature -1 C": _shift_input("temperature_moy_c", "-1"),
    "Engrais active": _FERTILISED,
    "Engrais retire": {"utilisation_engrais": "0"},
    "Irrigation activee": _IRRIGATED,
    "Irrigation retiree": {"acces_irrigation": "0"},
}
INTERVENTIONS = {
    "Pluie +100 mm": _MORE_RAIN,
    "Engrais": _FERTILISED,
    "Irrigation": _IRRIGATED,
    "Engrais + irrigation": _FERTILISED | _IRRIGATED,
    "Pluie + engrais + irrigation": _MORE_RAIN | _FERTILISED | _IRRIGATED,
}

# Rainfall, in mm, at which response curves are evaluated.
RAINFALL_GRID = range(350, 1351, 50)


def compare_variants(
    requests_df: DataFrame,
    changes: Mapping[str, Change],
    models: Models,
    history: History | None,
) -> DataFrame:
    """Score each request at baseline (``variant_no`` 1) and under each named change.

    Adds ``probability``, ``base_probability`` and their difference ``impact``. If ``history`` is given,
    each variant's probability is blended with its own exact matches and nearest neighbors.
    """
    changed_cols = sorted({name for change in changes.values() for name in change})
    variant_structs = [
        named_struct(
            variant_no=literal(variant_no),
            variant=literal(label),
            **{name: change.get(name, name) for name in changed_cols},
        )
        for variant_no, (label, change) in enumerate(
            {BASELINE_LABEL: {}, **changes}.items(), start=1
        )
    ]
    variants_df = _repartition_for_variants(requests_df).selectExpr(
        *requests_df.drop(*changed_cols).columns, inline_structs(variant_structs)
    )
    scored_df = models.score(variants_df, only_chosen=True)
    if history:
        scored_df = blend_probabilities(
            history.with_evidence(scored_df), SELECTED_MODEL_PROBABILITY
        )
    scored_df = scored_df.withColumns(
        columns(
            probability="final_probability" if history else SELECTED_MODEL_PROBABILITY
        )
    )
    baseline = "min_by(probability, variant_no) OVER (PARTITION BY request_id)"
    impact = round_even("probability - base_probability", 9)
    return scored_df.withColumns(columns(base_probability=baseline)).withColumns(
        columns(impact=impact)
    )


def compute_sensitivity(requests_df: DataFrame, models: Models) -> DataFrame:
    """Rank single-input changes by their absolute impact on the selected model's raw probability."""
    impact_window = "PARTITION BY request_id ORDER BY abs(impact) DESC, variant_no"
    return (
        compare_variants(requests_df, SINGLE_CHANGES, models, history=None)
        .filter("variant_no > 1")
        .selectExpr(
            "request_id",
            "variant AS changement",
            "probability",
            "impact",
            f"row_number() OVER ({impact_window}) AS rank_no",
        )
    )


def compare_interventions(
    requests_df: DataFrame, models: Models, history: History | None
) -> DataFrame:
    """Return the prediction and probability gain for each rainfall, fertilizer and irrigation scenario."""
    return compare_variants(requests_df, INTERVENTIONS, models, history).selectExpr(
        "request_id",
        "variant_no",
        "variant AS scenario",
        f"{prediction_label('probability', 'seuil')} AS prediction",
        "probability",
        "impact AS gain",
    )


def simulate_requested_changes(
    requests_df: DataFrame, models: Models, history: History | None
) -> DataFrame:
    """Score each request with the weather and farming practice changes it specifies."""
    change = {
        **_shift_input("pluviometrie_mm", "rain_delta"),
        **_shift_input("temperature_moy_c", "temp_delta"),
        "utilisation_engrais": "coalesce(sim_engrais, utilisation_engrais)",
        "acces_irrigation": "coalesce(sim_irrigation, acces_irrigation)",
    }
    return (
        compare_variants(requests_df, {"Simulation": change}, models, history)
        .filter("variant_no > 1")
        .selectExpr(
            "request_id",
            *change,
            "base_probability",
            "probability AS changed_probability",
            "impact",
            f"{risk_level('probability')} AS niveau_risque",
        )
    )


def rainfall_response(requests_df: DataFrame, models: Models) -> DataFrame:
    """Return every model's raw probability for each request at each value in ``RAINFALL_GRID``."""
    grid_df = _repartition_for_variants(requests_df).selectExpr(
        "*", f"explode({literal(RAINFALL_GRID)}) AS pluviometrie"
    )
    scored_df = models.score(
        grid_df.withColumns(columns(pluviometrie_mm="double(pluviometrie)"))
    )
    return scored_df.select("request_id", "pluviometrie", *PROBABILITY_COLUMNS)


def summarize_risk_by(
    requests_df: DataFrame, group_col: str, models: Models, history: History
) -> DataFrame:
    """Count at-risk plots per group, and how many would reach the threshold under each intervention."""
    combined_label = "Engrais + irrigation"
    labels_by_metric = {
        "rescued_engrais": "Engrais",
        "rescued_irrigation": "Irrigation",
        "rescued_both": combined_label,
    }
    changes = {label: INTERVENTIONS[label] for label in labels_by_metric.values()}

    def build_at_risk_condition(label: str) -> str:
        return f"base_probability < seuil AND variant = {literal(label)}"

    return (
        compare_variants(requests_df, changes, models, history)
        .groupBy(group_col)
        .agg(
            *to_aliased_columns(
                n_requests="count_if(variant_no = 1)",
                mean_probability="avg(if(variant_no = 1, probability, NULL))",
                n_at_risk=f"count_if({build_at_risk_condition(BASELINE_LABEL)})",
                **{
                    name: f"count_if({build_at_risk_condition(label)} AND probability >= seuil)"
                    for name, label in labels_by_metric.items()
                },
                mean_gain_both=f"avg(if({build_at_risk_condition(combined_label)}, impact, NULL))",
            )
        )
    )


def _repartition_for_variants(requests_df: DataFrame) -> DataFrame:
    """Repartition by request to size tasks for the expanded rows and keep a request's variants in one partition."""
    return requests_df.repartition(
        num_compute_partitions(requests_df.sparkSession), "request_id"
    )
