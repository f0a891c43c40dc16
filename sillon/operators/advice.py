"""Rule-based agronomic advice from a plot's score, weather, farming practices and model agreement."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sillon.functions.sql import case_when, comma_join, literal, named_struct

CROP_PLACEHOLDER = "{crop}"


@dataclass(frozen=True)
class AdviceRule:
    """An advice item and the SQL condition that triggers it."""

    code: str
    priority: str
    condition: str
    action: str
    reason: str

    @property
    def advice(self) -> str:
        """SQL struct expression for the advice, with any crop placeholder replaced by the plot's crop."""
        action = literal(self.action)
        if CROP_PLACEHOLDER in self.action:
            crop = "coalesce(nullif(culture, ''), 'la culture en place')"
            action = f"replace({action}, {literal(CROP_PLACEHOLDER)}, {crop})"
        return named_struct(
            rule_code=literal(self.code),
            priority=literal(self.priority),
            action_text=action,
            reason_text=literal(self.reason),
        )


# Advice is emitted in topic order. Within a topic only the first matching rule applies,
# and a condition on a null value does not match.
RULES_BY_TOPIC = {
    "score": (
        AdviceRule(
            "priority_follow_up",
            "Haute",
            "final_probability < seuil",
            "Inscrire la parcelle en tête de la prochaine tournée.",
            "Ses chances de réussite n'atteignent pas le seuil retenu.",
        ),
        AdviceRule(
            "confirm_in_field",
            "Moyenne",
            "final_probability < seuil + 0.12D",
            "Passer voir la parcelle avant de compter sur elle.",
            "Le seuil n'est franchi que de peu.",
        ),
    ),
    "rainfall": (
        AdviceRule(
            "drought_plan",
            "Haute",
            "pluviometrie_mm < 500",
            "Préparer dès maintenant un plan de sécheresse.",
            "Il tombe moins de 500 mm de pluie.",
        ),
        AdviceRule(
            "mulch_and_reschedule",
            "Moyenne",
            "pluviometrie_mm < 650",
            "Couvrir le sol et semer au plus près des pluies.",
            "Il tombe moins de 650 mm de pluie.",
        ),
        AdviceRule(
            "watch_drainage",
            "Moyenne",
            "pluviometrie_mm > 1050",
            "Dégager les rigoles et guetter les pourritures.",
            "Il tombe plus de 1 050 mm de pluie.",
        ),
    ),
    "fertiliser": (
        AdviceRule(
            "consider_fertiliser",
            "Moyenne",
            "utilisation_engrais = 0",
            f"Chiffrer un apport d'engrais pour {CROP_PLACEHOLDER}.",
            "La parcelle n'en reçoit aucun.",
        ),
    ),
    "water": (
        AdviceRule(
            "find_water",
            "Moyenne",
            "acces_irrigation = 0 AND pluviometrie_mm < 850",
            "Prévoir un arrosage d'appoint ou des semences sobres en eau.",
            "La parcelle n'est pas irriguée et reçoit moins de 850 mm.",
        ),
    ),
    "temperature": (
        AdviceRule(
            "heat_stress",
            "Moyenne",
            "temperature_moy_c > 24",
            "Ombrager les plants et garder le sol frais.",
            "Il fait plus de 24 °C en moyenne.",
        ),
        AdviceRule(
            "cool_variety",
            "Basse",
            "temperature_moy_c < 16",
            "Préférer des semences d'altitude.",
            "Il fait moins de 16 °C en moyenne.",
        ),
    ),
    "models": (
        AdviceRule(
            "verify_disagreement",
            "Haute",
            "NOT unanimous",
            "Prendre l'avis d'un technicien avant d'engager des frais.",
            "Les modèles se contredisent sur cette parcelle.",
        ),
    ),
}
DEFAULT_RULE = AdviceRule(
    "routine_monitoring",
    "Basse",
    "true",
    "Poursuivre les visites au rythme habituel.",
    "Aucune alerte ne concerne cette parcelle.",
)


def with_advice(scored_df: DataFrame) -> DataFrame:
    """Add a non-empty ``advice`` array to requests that have a final probability and model vote."""
    topic_exprs = [
        case_when((rule.condition, rule.advice) for rule in rules)
        for rules in RULES_BY_TOPIC.values()
    ]
    return scored_df.selectExpr(
        "*", f"array_compact(array({comma_join(topic_exprs)})) AS fired"
    ).selectExpr(
        "* EXCEPT (fired)",
        f"if(array_size(fired) > 0, fired, array({DEFAULT_RULE.advice})) AS advice",
    )


def explode_advice(scored_df: DataFrame) -> DataFrame:
    """Return one row per advice item, numbered from 1 within each request."""
    exploded_df = with_advice(scored_df).selectExpr(
        "request_id", "posexplode_outer(advice)"
    )
    return exploded_df.selectExpr("request_id", "pos + 1 AS advice_no", "col.*")
