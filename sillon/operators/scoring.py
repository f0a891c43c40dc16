"""Score plots with the three models and combine their predictions by majority vote.

Scoring is a stateless projection with no shuffle, so it works unchanged on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sillon.domain import (
    INPUTS,
    LOGISTIC,
    MODELS,
    PROBABILITY_COLUMNS,
    probability_column,
)
from sillon.functions.labels import prediction_label
from sillon.functions.sql import (
    inline_structs,
    columns,
    case_when,
    literal,
    named_struct,
)
from sillon.operators.stored_trees import StoredTrees

# Probability from the model selected by the request's ``model_key``.
SELECTED_MODEL_PROBABILITY = case_when(
    (f"model_key = {literal(key)}", probability_column(key)) for key in MODELS
)
MEAN_PROBABILITY = f"(({' + '.join(PROBABILITY_COLUMNS)}) / {len(MODELS)})"


@dataclass(frozen=True)
class ModelInput:
    """Preprocessing settings and logistic regression parameters for one input column."""

    colonne: str
    kind: str
    categories: Sequence[str]
    default_value: str
    fill_value: str
    center: float
    spread: float
    coefficients: Sequence[float]

    @property
    def filled(self) -> str:
        """SQL expression for the input, with nulls imputed from ``fill_value``."""
        fill_value = (
            self.fill_value if self.kind == "categorical" else float(self.fill_value)
        )
        return f"coalesce({self.colonne}, {literal(fill_value)})"

    @property
    def log_odds(self) -> str:
        """SQL expression for the input's log-odds contribution. Unknown categories contribute 0."""
        if self.kind != "categorical":
            centred = f"({self.filled} - {literal(self.center)})"
            return (
                f"{literal(self.coefficients[0])} * {centred} / {literal(self.spread)}"
            )
        category_index = (
            f"int(array_position({literal(self.categories)}, {self.filled}))"
        )
        return f"{literal([0.0, *self.coefficients])}[{category_index}]"


@dataclass(frozen=True)
class Models:
    """A decision tree, a random forest and a logistic regression over the same inputs."""

    inputs: Mapping[str, ModelInput]
    intercept: float
    trees: Mapping[str, StoredTrees]

    def score(self, plots: DataFrame, only_chosen: bool = False) -> DataFrame:
        """Add each model's probability of a good harvest.

        With ``only_chosen``, a tree model is evaluated only for requests whose ``model_key`` selects it.
        """
        imputed_inputs = {name: self.inputs[name].filled for name in INPUTS}
        scores = {}
        for key, trees in self.trees.items():
            should_score = f"model_key <=> {literal(key)}" if only_chosen else "true"
            scores[probability_column(key)] = trees.probability(
                imputed_inputs, should_score
            )
        terms = [
            literal(self.intercept),
            *(self.inputs[name].log_odds for name in INPUTS),
        ]
        scores[probability_column(LOGISTIC)] = expr(
            f"1 / (1 + exp(-({' + '.join(terms)})))"
        )
        return plots.withColumns(scores)


def unpivot_by_model(scored_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot scores to one row per plot and model, with ``model_key`` and ``probability`` columns."""
    scores = [
        named_struct(model_key=literal(key), probability=probability_column(key))
        for key in MODELS
    ]
    return scored_df.selectExpr(*id_cols, inline_structs(scores))


def with_votes(scored_df: DataFrame, threshold: str) -> DataFrame:
    """Add each model's prediction at the threshold, the majority vote and agreement metrics."""
    good_votes = (
        "("
        + " + ".join(f"int({name} >= {threshold})" for name in PROBABILITY_COLUMNS)
        + ")"
    )
    bad_votes = f"({len(MODELS)} - {good_votes})"
    return scored_df.withColumns(
        columns(
            **{
                f"{key}_prediction": prediction_label(
                    probability_column(key), threshold
                )
                for key in MODELS
            },
            mean_probability=MEAN_PROBABILITY,
            votes_bonne=good_votes,
            consensus_prediction=prediction_label(good_votes, bad_votes),
            consensus_ratio=f"greatest({good_votes}, {bad_votes}) / {len(MODELS)}",
            unanimous=f"{good_votes} IN (0, {len(MODELS)})",
        )
    )
