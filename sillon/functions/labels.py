"""Report display labels for probabilities, classes, models and features."""

from sillon.domain import MODEL_NAMES, MODELS
from sillon.functions.sql import case_when, literal

# Minimum probability for each risk band; anything lower is high risk.
RISK_BANDS = ((0.75, "Risque faible"), (0.55, "Risque moyen"))
HIGH_RISK = "Risque eleve"

# High confidence requires both this minimum probability and this margin above the threshold.
CONFIDENT_PROBABILITY = 0.75
CONFIDENCE_MARGIN = 0.15


def prediction_label(probability: str, threshold: str) -> str:
    """Return 'Bonne' if the probability is at or above the threshold, otherwise 'Mauvaise'."""
    return f"if({probability} >= {threshold}, 'Bonne', 'Mauvaise')"


def long_prediction_label(probability: str, threshold: str) -> str:
    """Return the long-form label used in the prediction log."""
    return f"concat({prediction_label(probability, threshold)}, ' recolte')"


def risk_level(probability: str) -> str:
    """Map a probability to a fixed risk band, independent of the decision threshold."""
    bands = [
        (f"{probability} >= {literal(bound)}", literal(name))
        for bound, name in RISK_BANDS
    ]
    return case_when(bands, literal(HIGH_RISK))


def confidence_band(probability: str, threshold: str) -> str:
    """Map a probability to a confidence band relative to the decision threshold."""
    margin = literal(CONFIDENCE_MARGIN)
    lower_bounds = {
        "Confiance elevee": f"greatest({literal(CONFIDENT_PROBABILITY)}, {threshold} + {margin})",
        "Signal positif a confirmer": threshold,
        "Zone incertaine": f"{threshold} - {margin}",
    }
    bands = [
        (f"{probability} >= {bound}", literal(name))
        for name, bound in lower_bounds.items()
    ]
    return case_when(bands, literal(HIGH_RISK))


def class_name(label: str, missing: str | None = "Manquante") -> str:
    """Map a 0/1 label to its class name."""
    return f"CASE {label} WHEN 1 THEN 'Bonne' WHEN 0 THEN 'Mauvaise' ELSE {literal(missing)} END"


def model_name(model_key: str) -> str:
    """Map a model key to its display name."""
    return case_when(
        (f"{model_key} = {literal(key)}", literal(name))
        for key, name in MODEL_NAMES.items()
    )


def model_order(model_key: str) -> str:
    """Return a model's position in the tie-break order: tree, forest, logistic."""
    return f"array_position({literal(MODELS)}, {model_key})"


def feature_label(feature: str) -> str:
    """Strip the type prefix from a feature name and replace underscores with spaces."""
    return f"replace(regexp_replace({feature}, '(continuous|binary|categorical)__', ''), '_', ' ')"
