"""Validation, scoring and audit records for submitted prediction forms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sillon.domain import CATEGORICAL_COLUMNS, FORM_LIMITS, INPUTS
from sillon.functions.formatting import format_timestamp
from sillon.functions.labels import long_prediction_label, model_name, risk_level
from sillon.functions.numbers import round_even
from sillon.functions.sql import (
    inline_structs,
    case_when,
    literal,
    to_aliased_columns,
    named_struct,
)
from sillon.operators.anchoring import History, anchor_requests, blend_probabilities
from sillon.operators.scoring import SELECTED_MODEL_PROBABILITY, Models, with_votes

# Audit record fields, as expressions over the output of ``assess_requests``. Labels use unrounded values.
AUDIT_FIELDS = {
    "request_id": "request_id",
    "saved_at": format_timestamp("submitted_at"),
    "modele": model_name("model_key"),
    "seuil": "seuil",
    "prediction": long_prediction_label("final_probability", "seuil"),
    "niveau_risque": risk_level("final_probability"),
    "probabilite_bonne": round_even("final_probability", 4),
    "probabilite_modele_brut": round_even("model_probability", 4),
    "probabilite_historique_csv": round_even("historical_probability", 4),
    "source_conformite": "source_conformite",
    "conformite_csv": "conformite_csv",
    "consensus": round_even("consensus_ratio", 4),
    **{name: name for name in INPUTS},
}


def find_violations(
    requests: DataFrame, categories: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per input that is missing, outside the form's limits or an unknown category."""

    def build_check(name: str) -> str:
        def build_violation(
            problem: str, value: str = "NULL", limit: float | None = None
        ) -> str:
            return named_struct(
                colonne=literal(name),
                problem=literal(problem),
                given_value=f"double({value})",
                limit_value=f"double({literal(limit)})",
            )

        cases = [(f"{name} IS NULL", build_violation("missing"))]
        if name in FORM_LIMITS:
            low, high = FORM_LIMITS[name]
            cases.append(
                (f"{name} < {literal(low)}", build_violation("below", name, low))
            )
            cases.append(
                (f"{name} > {literal(high)}", build_violation("above", name, high))
            )
        if name in CATEGORICAL_COLUMNS:
            is_known = f"array_contains({literal(categories[name])}, {name})"
            cases.append((f"NOT {is_known}", build_violation("unknown")))
        return case_when(cases)

    checked = requests.selectExpr(
        "request_id", inline_structs(map(build_check, INPUTS))
    )
    return checked.filter("problem IS NOT NULL")


def assess_requests(requests: DataFrame, models: Models, history: History) -> DataFrame:
    """Blend the selected model's score with history, and add all models' votes at the request's threshold."""
    return with_votes(anchor_requests(requests, models, history), "seuil")


def with_release_predictions(
    requests_with_evidence: DataFrame,
    models: Models,
    categories: Mapping[str, Sequence[str]],
    prefix: str,
) -> DataFrame:
    """Add a release's probabilities, prediction and unknown category count as prefixed columns."""
    unknown_flags = [
        f"int({name} IS NOT NULL AND NOT array_contains({literal(categories[name])}, {name}))"
        for name in CATEGORICAL_COLUMNS
    ]
    output_exprs = {
        "model_probability": "model_probability",
        "final_probability": "final_probability",
        "prediction": long_prediction_label("final_probability", "seuil"),
        "n_unknown": " + ".join(unknown_flags),
    }
    blended = blend_probabilities(
        models.score(requests_with_evidence, only_chosen=True),
        SELECTED_MODEL_PROBABILITY,
    )
    return blended.select(
        *requests_with_evidence.columns,
        *to_aliased_columns(
            **{f"{prefix}_{name}": expr for name, expr in output_exprs.items()}
        ),
    )


def audit_records(requests: DataFrame, models: Models, history: History) -> DataFrame:
    """Build an audit record for each request, with its prediction, supporting scores and inputs."""
    return assess_requests(requests, models, history).select(
        *to_aliased_columns(**AUDIT_FIELDS)
    )
