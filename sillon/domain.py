"""Harvest domain definitions: column roles, vocabularies, limits and weights shared by every job."""

from dataclasses import astuple, dataclass

# The eleven input features, grouped by type.
CATEGORICAL_COLUMNS = ("saison", "province", "culture")
CONTINUOUS_COLUMNS = (
    "annee",
    "altitude_m",
    "pluviometrie_mm",
    "temperature_moy_c",
    "superficie_ha",
    "nb_menages",
)
FLAG_COLUMNS = ("utilisation_engrais", "acces_irrigation")
NUMERIC_INPUTS = CONTINUOUS_COLUMNS + FLAG_COLUMNS
INPUTS = CATEGORICAL_COLUMNS + NUMERIC_INPUTS
INPUTS_BY_TYPE = {
    "categorical": CATEGORICAL_COLUMNS,
    "continuous": CONTINUOUS_COLUMNS,
    "binary": FLAG_COLUMNS,
}

# The label, and the outcome columns that would cause target leakage if used as features.
LABEL = "bonne_recolte"
LEAKAGE_COLUMNS = ("rendement_t_ha", "production_totale_t")
NUMERIC_COLUMNS = (*NUMERIC_INPUTS, *LEAKAGE_COLUMNS, LABEL)

# The three models and their display names, in tie-break order.
TREE = "decision_tree"
FOREST = "random_forest"
LOGISTIC = "logistic_regression"
MODEL_NAMES = {
    TREE: "Arbre de decision",
    FOREST: "Foret aleatoire",
    LOGISTIC: "Regression logistique",
}
MODELS = tuple(MODEL_NAMES)

SEED = 42
DEFAULT_SEASON = "A"
DEFAULT_THRESHOLD = 0.5

# Maize spellings: variants in raw data, the canonical form for models, and the display form for exports.
MAIZE_SPELLINGS = ("Mais", "mais", "MAIS", "Maïs", "maïs", "MaÃ¯s", "maÃ¯s", "MaÄ¼s")
MAIZE = "Maïs"
MAIZE_DISPLAY = "Mais"

# Boolean strings accepted for the two flag columns in uploaded files (case-sensitive).
TRUE_VALUES = ("Oui", "oui", "Yes", "yes", "TRUE", "True", "true")
FALSE_VALUES = ("Non", "non", "No", "no", "FALSE", "False", "false")

# UTF-8 words that were wrongly decoded as Latin-1, and their ASCII replacements.
MOJIBAKE_REPLACEMENTS = {
    "MaÃ¯s": "Mais",
    "maÃ¯s": "mais",
    "tempÃ©rature": "temperature",
    "rÃ©colte": "recolte",
}

# Valid ranges (inclusive) for the prediction form fields.
FORM_LIMITS = {
    "annee": (2015, 2035),
    "altitude_m": (0, 3000),
    "pluviometrie_mm": (0, 2000),
    "temperature_moy_c": (0, 45),
    "superficie_ha": (0.01, 100),
    "nb_menages": (1, 10000),
}

# Feature weights for the distance between two plots. Applied to the range-normalized difference
# for continuous features, and per mismatch for the others.
DISTANCE_WEIGHTS = {
    "annee": 0.25,
    "altitude_m": 0.75,
    "pluviometrie_mm": 1.15,
    "temperature_moy_c": 0.85,
    "superficie_ha": 0.35,
    "nb_menages": 0.30,
    "utilisation_engrais": 0.45,
    "acces_irrigation": 0.45,
    "saison": 0.18,
    "province": 0.55,
    "culture": 0.70,
}


@dataclass(frozen=True)
class Roles:
    """Feature columns used to compare plots, by type. Scopes use province and crop regardless."""

    categorical: tuple[str, ...] = CATEGORICAL_COLUMNS
    continuous: tuple[str, ...] = CONTINUOUS_COLUMNS
    binary: tuple[str, ...] = FLAG_COLUMNS

    @property
    def numeric(self) -> tuple[str, ...]:
        """Continuous and binary features, required for both matching and distance computation."""
        return self.continuous + self.binary

    @property
    def inputs(self) -> tuple[str, ...]:
        """All categorical and numeric features."""
        return self.categorical + self.numeric

    def without(self, *excluded: str) -> "Roles":
        """Return a copy with the given features removed."""
        return Roles(
            *(
                tuple(name for name in names if name not in excluded)
                for names in astuple(self)
            )
        )


DEFAULT_ROLES = Roles()


def probability_column(model_key: str) -> str:
    """Return the name of the column holding a model's probability of a good harvest."""
    return f"{model_key}_prob_bonne"


PROBABILITY_COLUMNS = tuple(probability_column(model_key) for model_key in MODELS)
