"""DuckDB reference queries for the jobs in ``predictions``."""

from sillon.plans.common_sql import (
    SELECTED_MODEL_PROBABILITY,
    CONTINUOUS,
    INPUTS,
    MEAN_PROBABILITY,
    MODELS,
    CATEGORICAL,
    REQUEST_PLOTS,
    REQUESTS,
    SCORING_CTES,
    agreement_ratio,
    build_anchored_ctes,
    expand_template,
    risk_band,
    round_half_even,
    union_all,
    verdict,
    count_good_votes,
)

WITH_SCORED_REQUESTS = f"WITH RECURSIVE {REQUEST_PLOTS}, {SCORING_CTES}"
WITH_ANCHORED_REQUESTS = build_anchored_ctes(REQUEST_PLOTS, SELECTED_MODEL_PROBABILITY)

_UNKNOWN_CATEGORY_TEMPLATE = """SELECT id, '#', 'unknown', NULL, NULL FROM plots, model_inputs
    WHERE colonne = '#' AND NOT list_contains(categories, #)"""
REQUEST_VIOLATIONS = f"""
WITH {REQUEST_PLOTS}, limits(colonne, low, high) AS (VALUES
    ('annee', 2015e0, 2035e0), ('altitude_m', 0, 3000), ('pluviometrie_mm', 0, 2000),
    ('temperature_moy_c', 0, 45), ('superficie_ha', 0.01e0, 100), ('nb_menages', 1, 10000))
SELECT id AS request_id, colonne, if(v < low, 'below', 'above') AS problem, v AS given_value,
    if(v < low, low, high) AS limit_value
FROM ({union_all("SELECT id, '#' AS colonne, #::DOUBLE AS v FROM plots", CONTINUOUS)})
JOIN limits USING (colonne) WHERE v < low OR v > high
UNION ALL {union_all("SELECT id, '#', 'missing', NULL, NULL FROM plots WHERE # IS NULL", INPUTS)}
UNION ALL {union_all(_UNKNOWN_CATEGORY_TEMPLATE, CATEGORICAL)}
"""

SCORE_LONG = f"""{WITH_SCORED_REQUESTS}
SELECT request_id, model_key, {verdict("p", "seuil")} AS prediction, p AS prob_bonne,
    1 - p AS risque_mauvaise
FROM ({union_all("SELECT request_id, seuil, '#' AS model_key, # AS p FROM scored", MODELS)})
"""

MODEL_CONSENSUS = f"""{WITH_SCORED_REQUESTS}
SELECT request_id, {MEAN_PROBABILITY} AS mean_probability, {count_good_votes("seuil")} AS votes_bonne,
    {verdict("votes_bonne", "2")} AS consensus_prediction, {agreement_ratio("seuil")} AS consensus_ratio,
    consensus_ratio = 1 AS unanimous
FROM scored
"""

HISTORICAL_ANCHOR = f"""{WITH_ANCHORED_REQUESTS}
SELECT request_id, m AS model_probability, r AS historical_probability, mean_distance,
    w AS history_weight, p AS final_probability, source_conformite, conformite_csv
FROM anchored
"""

RISK_BANDS = f"""{WITH_ANCHORED_REQUESTS}
SELECT request_id, p AS probability, {verdict("p", "seuil")} || ' recolte' AS prediction,
    CASE WHEN p >= 0.75e0 AND p >= seuil + 0.15e0 THEN 'Confiance elevee'
        WHEN p >= seuil THEN 'Signal positif a confirmer'
        WHEN p >= seuil - 0.15e0 THEN 'Zone incertaine' ELSE 'Risque eleve' END AS confidence,
    {risk_band("p")} AS niveau_risque
FROM anchored
"""

# Triggered recommendation rules, without the message text.
FIRED_RULES = f"""{WITH_ANCHORED_REQUESTS}, fired AS (
    SELECT request_id, [code FOR code IN [
        CASE WHEN p < seuil THEN 'priority_follow_up'
            WHEN p < seuil + 0.12e0 THEN 'confirm_in_field' END,
        CASE WHEN pluviometrie_mm < 500 THEN 'drought_plan'
            WHEN pluviometrie_mm < 650 THEN 'mulch_and_reschedule'
            WHEN pluviometrie_mm > 1050 THEN 'watch_drainage' END,
        CASE WHEN utilisation_engrais = 0 THEN 'consider_fertiliser' END,
        CASE WHEN acces_irrigation = 0 AND pluviometrie_mm < 850 THEN 'find_water' END,
        CASE WHEN temperature_moy_c > 24 THEN 'heat_stress'
            WHEN temperature_moy_c < 16 THEN 'cool_variety' END,
        CASE WHEN {agreement_ratio("seuil")} < 1 THEN 'verify_disagreement' END
    ] IF code IS NOT NULL] AS found, if(len(found) > 0, found, ['routine_monitoring']) AS codes
    FROM anchored)
SELECT *, CASE WHEN rule_code IN ('cool_variety', 'routine_monitoring') THEN 'Basse'
    WHEN rule_code IN ('priority_follow_up', 'drought_plan', 'verify_disagreement') THEN 'Haute'
    ELSE 'Moyenne' END AS priority
FROM (SELECT request_id, generate_subscripts(codes, 1)::INT AS advice_no, unnest(codes) AS rule_code
      FROM fired)
"""


def _build_variants_cte(changes_sql: str) -> str:
    """Build the ``plots`` CTE by cross joining the requests with the VALUES rows in ``changes_sql``.

    Each row is (variant number, title, rainfall delta, temperature delta, fertiliser, irrigation).
    """
    return f"""plots AS (
    SELECT [request_id, variant_no] AS id, * REPLACE (
        if(rain < 0 AND pluviometrie_mm + rain < 0, 0, pluviometrie_mm + rain) AS pluviometrie_mm,
        if(heat < 0 AND temperature_moy_c + heat < 0, 0, temperature_moy_c + heat)
            AS temperature_moy_c,
        coalesce(fertiliser, utilisation_engrais) AS utilisation_engrais,
        coalesce(irrigation, acces_irrigation) AS acces_irrigation)
    FROM {REQUESTS}, (VALUES {changes_sql}) v(variant_no, title, rain, heat, fertiliser, irrigation))"""


_IMPACT = round_half_even(
    "p - first(p) OVER (PARTITION BY request_id ORDER BY variant_no)", 9
)

_SINGLE_CHANGES = """(0, '', 0, 0, NULL, NULL),
    (1, 'Pluie +100 mm', 100, 0, NULL, NULL), (2, 'Pluie -100 mm', -100, 0, NULL, NULL),
    (3, 'Temperature +1 C', 0, 1, NULL, NULL), (4, 'Temperature -1 C', 0, -1, NULL, NULL),
    (5, 'Engrais active', 0, 0, 1, NULL), (6, 'Engrais retire', 0, 0, 0, NULL),
    (7, 'Irrigation activee', 0, 0, NULL, 1), (8, 'Irrigation retiree', 0, 0, NULL, 0)"""
LOCAL_SENSITIVITY = f"""
WITH RECURSIVE {_build_variants_cte(_SINGLE_CHANGES)}, {SCORING_CTES}
SELECT request_id, title AS changement, p AS probability, impact,
    row_number() OVER (PARTITION BY request_id ORDER BY abs(impact) DESC, variant_no)::INT AS rank_no
FROM (SELECT *, {_IMPACT} AS impact FROM (SELECT *, {SELECTED_MODEL_PROBABILITY} AS p FROM scored))
WHERE variant_no > 0
"""

_INTERVENTIONS = """(1, 'Situation actuelle', 0, 0, NULL, NULL), (2, 'Pluie +100 mm', 100, 0, NULL, NULL),
    (3, 'Engrais', 0, 0, 1, NULL), (4, 'Irrigation', 0, 0, NULL, 1),
    (5, 'Engrais + irrigation', 0, 0, 1, 1), (6, 'Pluie + engrais + irrigation', 100, 0, 1, 1)"""
INTERVENTION_TABLE = f"""{build_anchored_ctes(_build_variants_cte(_INTERVENTIONS), SELECTED_MODEL_PROBABILITY)}
SELECT request_id, variant_no, title AS scenario, {verdict("p", "seuil")} AS prediction,
    p AS probability, {_IMPACT} AS gain
FROM anchored
"""

PROVINCE_OUTLOOK = f"""
WITH outcomes AS (
    SELECT request_id, list(prediction = 'Bonne' ORDER BY variant_no) AS good,
        arg_min(probability, variant_no) AS base, max(gain) FILTER (variant_no = 5) AS gain
    FROM ({INTERVENTION_TABLE}) GROUP BY request_id)
SELECT province, count(*) AS n_requests, avg(base) AS mean_probability,
    count(*) FILTER (NOT good[1]) AS n_at_risk,
    count(*) FILTER (NOT good[1] AND good[3]) AS rescued_engrais,
    count(*) FILTER (NOT good[1] AND good[4]) AS rescued_irrigation,
    count(*) FILTER (NOT good[1] AND good[5]) AS rescued_both,
    avg(gain) FILTER (NOT good[1]) AS mean_gain_both
FROM outcomes JOIN {REQUESTS} USING (request_id) GROUP BY province
"""

RESPONSE_CURVE = f"""
WITH RECURSIVE plots AS (
    SELECT [request_id, rain] AS id, * REPLACE (rain::DOUBLE AS pluviometrie_mm)
    FROM {REQUESTS}, generate_series(350, 1350, 50) grid(rain)), {SCORING_CTES}
SELECT request_id, rain::INT AS pluviometrie, {expand_template("# AS #_prob_bonne", MODELS)} FROM scored
"""

_WHAT_IF_PLOTS = f"""plots AS (
    SELECT [request_id, 1] AS id, * FROM {REQUESTS}
    UNION ALL
    SELECT [request_id, 2], * REPLACE (
        if(pluviometrie_mm + rain_delta < 0, 0, pluviometrie_mm + rain_delta) AS pluviometrie_mm,
        if(temperature_moy_c + temp_delta < 0, 0, temperature_moy_c + temp_delta)
            AS temperature_moy_c,
        coalesce(sim_engrais, utilisation_engrais) AS utilisation_engrais,
        coalesce(sim_irrigation, acces_irrigation) AS acces_irrigation)
    FROM {REQUESTS})"""
WHAT_IF = f"""{build_anchored_ctes(_WHAT_IF_PLOTS, SELECTED_MODEL_PROBABILITY)}
SELECT request_id, c.pluviometrie_mm, c.temperature_moy_c, c.utilisation_engrais, c.acces_irrigation,
    b.p AS base_probability, c.p AS changed_probability, {round_half_even("c.p - b.p", 9)} AS impact,
    {risk_band("c.p")} AS niveau_risque
FROM anchored b JOIN anchored c USING (request_id) WHERE b.id < c.id
"""
