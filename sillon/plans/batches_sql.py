"""DuckDB reference queries for the ``batches`` jobs."""

from sillon.plans.common_sql import (
    CANONICAL_CROP,
    CONTINUOUS,
    DISPLAY_CROP,
    FLAGS,
    INPUTS,
    MEAN_PROBABILITY,
    MODELS,
    CATEGORICAL,
    OBSERVED,
    SCENARIOS,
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

_CELL_PATTERN = '("([^"]|"")*"|[^,"]*)'


def _parse_csv_line(line: str) -> str:
    return f"""if(regexp_full_match({line}, '{_CELL_PATTERN}(,{_CELL_PATTERN})*'), [
        nullif(if(c[1] = '"', replace(c[2:-2], '""', '"'), c), '')
        FOR c IN regexp_extract_all({line} || ',', '{_CELL_PATTERN},', 1)], NULL)"""


_HEADER = "nullif(if(header_line[1] = chr(65279), header_line[2:], header_line), '')"
_HEADERS = f"(SELECT upload_id, {_parse_csv_line(_HEADER)} AS names FROM uploads)"
_PARSED = f"""(
    SELECT *, CASE WHEN names IS NULL THEN 'no_header' WHEN cells IS NULL THEN 'bad_quotes'
        WHEN len(cells) > len(names) THEN 'too_many_cells' END AS problem
    FROM (SELECT *, {_parse_csv_line("csv_line")} AS cells FROM upload_lines WHERE csv_line <> '')
    LEFT JOIN {_HEADERS} USING (upload_id))"""

UPLOAD_CELLS = f"""
SELECT line_id, generate_subscripts(names, 1)::INT AS cell_no, upload_id, unnest(names) AS colonne,
    unnest(cells) AS cell, problem
FROM {_PARSED} WHERE problem IS NULL
UNION ALL
SELECT line_id, 0, upload_id, NULL, NULL, problem FROM {_PARSED} WHERE problem IS NOT NULL
"""

_CELL_OR_DEFAULT = """if(list_contains(names, '#'), cells[list_position(names, '#')],
    (SELECT nullif(default_value, '') FROM model_inputs WHERE colonne = '#')) AS #"""
_NUMBER = r"""if(regexp_full_match(#, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(try_cast(# AS DOUBLE)), try_cast(# AS DOUBLE), NULL)"""
_BINARY = f"CASE {_NUMBER} WHEN 0 THEN 0 WHEN 1 THEN 1 END"
_FLAG = f"""CASE WHEN # IN ('Oui', 'oui', 'Yes', 'yes', 'TRUE', 'True', 'true') THEN 1
    WHEN # IN ('Non', 'non', 'No', 'no', 'FALSE', 'False', 'false') THEN 0 ELSE {_BINARY} END"""
CONFORM_UPLOADS = f"""
SELECT line_id, upload_id, saison, province, {CANONICAL_CROP} AS culture,
    {expand_template(_NUMBER + " AS #", CONTINUOUS)}, {expand_template(_FLAG + " AS #", FLAGS)},
    {expand_template(_BINARY + " AS #", ["bonne_recolte"])}
FROM (SELECT line_id, upload_id, {expand_template(_CELL_OR_DEFAULT, [*INPUTS, "bonne_recolte"])}
      FROM {_PARSED} WHERE problem IS NULL)
"""

VALIDATE_UPLOADS = f"""
WITH headers AS {_HEADERS}, lines AS ({CONFORM_UPLOADS})
SELECT upload_id, 'absent_column' AS finding, colonne, '' AS unknown_value
FROM headers, unnest({INPUTS}) t(colonne) WHERE NOT list_contains(names, colonne)
UNION ALL
SELECT upload_id, 'extra_column', colonne, ''
FROM (SELECT DISTINCT upload_id, names, unnest(names) AS colonne FROM headers)
WHERE NOT list_contains({INPUTS}, colonne)
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY list_position(names, colonne)) <= 8
UNION ALL
SELECT upload_id, 'unknown_value', colonne, v
FROM ({union_all("SELECT DISTINCT upload_id, '#' AS colonne, # AS v FROM lines", CATEGORICAL)})
JOIN model_inputs USING (colonne) JOIN headers USING (upload_id)
WHERE list_contains(names, colonne) AND NOT list_contains(categories, v)
QUALIFY row_number() OVER (PARTITION BY upload_id, colonne ORDER BY v) <= 5
"""


def _batch_scoring_query(plots_query: str) -> str:
    """Build a subquery with all batch scoring columns for plots with an ``id`` and a nullable label."""
    unlabelled_cte = (
        f"plots AS (SELECT * FROM ({plots_query}) WHERE bonne_recolte IS NULL)"
    )
    return f"""(
    SELECT * EXCLUDE (source_conformite), {expand_template(verdict("#") + " AS #_prediction", MODELS)},
        {expand_template("# AS #_prob_bonne", MODELS)}, {MEAN_PROBABILITY} AS prob_bonne_moyenne_modeles,
        {verdict(count_good_votes(), "2")} AS consensus_prediction_modeles, {agreement_ratio()} AS consensus_ratio,
        coalesce(bonne_recolte, p) AS prob_bonne_moyenne,
        {verdict("prob_bonne_moyenne")} AS prediction_conforme_donnees,
        coalesce(source_conformite, 'observed') AS source_conformite,
        ['Mauvaise', 'Bonne'][bonne_recolte + 1] AS cible_observee,
        {risk_band("prob_bonne_moyenne")} AS niveau_risque
    FROM (WITH RECURSIVE plots AS ({plots_query}), {SCORING_CTES} SELECT * FROM scored)
    LEFT JOIN ({build_anchored_ctes(unlabelled_cte, MEAN_PROBABILITY)} SELECT id, p, source_conformite FROM anchored)
    USING (id))"""


SCORE_UPLOADS = f"""
SELECT line_id, upload_id, {expand_template("#_prediction, #_prob_bonne", MODELS)}, prob_bonne_moyenne_modeles,
    consensus_prediction_modeles, consensus_ratio, prediction_conforme_donnees, prob_bonne_moyenne,
    source_conformite, cible_observee, niveau_risque
FROM {_batch_scoring_query(f"SELECT line_id AS id, * FROM ({CONFORM_UPLOADS})")}
"""

BATCH_KPIS = f"""
SELECT upload_id, count(line_id) AS n_scored, count(*) FILTER (prob_bonne_moyenne < 0.5) AS n_to_watch,
    avg(consensus_ratio) AS mean_consensus, coalesce(max(problems), 0) AS n_unreadable
FROM uploads LEFT JOIN ({SCORE_UPLOADS}) USING (upload_id)
LEFT JOIN (SELECT upload_id, count(problem) AS problems FROM {_PARSED} GROUP BY ALL) USING (upload_id)
GROUP BY upload_id
"""

SCORE_HARVESTS = f"""
SELECT row_id, prob_bonne_moyenne_modeles, consensus_prediction_modeles, consensus_ratio,
    prob_bonne_moyenne, source_conformite, prediction_conforme_donnees, niveau_risque
FROM {_batch_scoring_query(f"SELECT row_id AS id, * REPLACE ({CANONICAL_CROP} AS culture) FROM {OBSERVED}")}
"""

COMPLETE_SCENARIOS = f"""
WITH h AS {OBSERVED}
SELECT scenario_id, scenario, 'A' AS saison, province, culture, (SELECT max(annee) FROM h) AS annee,
    altitude_m, pluviometrie_mm, temperature_moy_c,
    coalesce((SELECT median(superficie_ha) FROM h WHERE h.culture = s.culture),
        (SELECT median(superficie_ha) FROM h)) AS superficie_ha,
    trunc(coalesce((SELECT median(nb_menages) FROM h WHERE h.province = s.province),
        (SELECT median(nb_menages) FROM h)))::INT AS nb_menages,
    utilisation_engrais, acces_irrigation
FROM {SCENARIOS} s
"""

SCORE_SCENARIOS = f"""
WITH RECURSIVE plots AS (SELECT scenario_id AS id, * FROM ({COMPLETE_SCENARIOS})), {SCORING_CTES}
SELECT scenario_id, scenario, province, culture,
    {expand_template(f"{verdict('#')} AS #_prediction, {round_half_even('#', 4)} AS #_prob_bonne", MODELS)}
FROM scored
"""

_PUBLISHED = f"""SELECT scenario_id AS id, NULL::INT AS bonne_recolte, * REPLACE (
    nullif(scenario, '') AS scenario, nullif(province, '') AS province,
    nullif({CANONICAL_CROP}, '') AS culture) FROM ({COMPLETE_SCENARIOS})"""
SCENARIO_DASHBOARD = f"""
SELECT scenario_id, scenario, province, {DISPLAY_CROP} AS culture, prediction_conforme_donnees,
    consensus_ratio, prob_bonne_moyenne, source_conformite
FROM {_batch_scoring_query(_PUBLISHED)}
"""
