"""DuckDB reference queries for the jobs in ``quality``."""

from sillon.plans.common_sql import (
    CONTINUOUS,
    FLAGS,
    CATEGORICAL,
    OBSERVED,
    expand_template,
    round_half_even,
    union_all,
)

_NUMERIC = [
    *CONTINUOUS,
    *FLAGS,
    "rendement_t_ha",
    "production_totale_t",
    "bonne_recolte",
]
WITH_MEASURES = f"""WITH observed AS {OBSERVED}, measures AS (
    {union_all("SELECT row_id, '#' AS colonne, #::DOUBLE AS v FROM observed", _NUMERIC)})"""

MISSING_VALUES = f"""
WITH observed AS {OBSERVED}
SELECT colonne, n - present AS nb_manquants,
    round_even(1e4 * nb_manquants / nullif(n, 0), 0) / 100 AS pct_manquants
FROM ({union_all("SELECT '#' colonne, count(*) n, count(#) present FROM observed", CATEGORICAL + _NUMERIC)})
"""

DESCRIBE_NUMERIC = f"""{WITH_MEASURES}
SELECT colonne, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q25, median(v) AS q50,
    quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM measures GROUP BY colonne
"""

CORRELATION_MATRIX = f"""{WITH_MEASURES}
SELECT a.colonne AS column_a, b.colonne AS column_b, count(a.v + b.v) AS n_pairs,
    if(min(a.v + 0 * b.v) < max(a.v + 0 * b.v) AND min(b.v + 0 * a.v) < max(b.v + 0 * a.v),
        corr(a.v, b.v), NULL) AS correlation
FROM measures a JOIN measures b USING (row_id) GROUP BY ALL
"""

TARGET_DISTRIBUTION = """
SELECT *, round_even(1e4 * effectif / sum(effectif) OVER (), 0) / 100 AS pourcentage,
    row_number() OVER (ORDER BY effectif DESC, libelle)::INT AS rank_no
FROM (SELECT coalesce(['Mauvaise', 'Bonne'][bonne_recolte + 1], 'Manquante') AS libelle,
          bonne_recolte AS classe, count(*) AS effectif
      FROM harvests GROUP BY ALL)
"""


def _ranked_means_sql(group_col: str, value_col: str) -> str:
    return f"""
SELECT row_number() OVER (
        ORDER BY {round_half_even(f"avg({value_col})", 9)} DESC NULLS LAST, {group_col} NULLS LAST)::INT AS rank_no,
    {group_col}, avg({value_col}) AS {value_col}
FROM {OBSERVED} GROUP BY {group_col}
"""


MEAN_YIELD_BY_CROP = _ranked_means_sql("culture", "rendement_t_ha")
MEAN_RAIN_BY_PROVINCE = _ranked_means_sql("province", "pluviometrie_mm")

PRODUCTION_BY_YEAR = f"""
SELECT annee, coalesce(sum(production_totale_t), 0) AS production_totale_t
FROM {OBSERVED} WHERE annee IS NOT NULL GROUP BY annee
"""

SUCCESS_RATE_BY_FLAG = """
SELECT utilisation_engrais, if(utilisation_engrais = 1, 'Avec engrais', 'Sans engrais') AS libelle,
    count(*) AS n_rows, avg(bonne_recolte) AS taux_bonne
FROM harvests WHERE utilisation_engrais + bonne_recolte IS NOT NULL GROUP BY ALL
"""

BOX_STATS = f"""
WITH yields AS (SELECT culture, rendement_t_ha AS v FROM {OBSERVED} WHERE v IS NOT NULL),
boxes AS (
    SELECT culture, count(*) AS n_values, quantile_cont(v, 0.25) AS q25, median(v) AS q50,
        quantile_cont(v, 0.75) AS q75
    FROM yields GROUP BY culture)
SELECT culture, n_values, q25, q50, q75, min(v) FILTER (inside) AS whisker_low,
    max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, v BETWEEN {round_half_even("q25 - 1.5 * (q75 - q25)", 9)}
                AND {round_half_even("q75 + 1.5 * (q75 - q25)", 9)} AS inside
      FROM yields JOIN boxes USING (culture))
GROUP BY ALL
"""

CATEGORY_VOCABULARY = f"""
SELECT *, row_number() OVER (PARTITION BY colonne ORDER BY category)::INT AS rank_no
FROM ({union_all("SELECT DISTINCT '#' AS colonne, # AS category FROM harvests", CATEGORICAL)})
WHERE category IS NOT NULL
"""

FEATURE_DEFAULTS = f"""
SELECT max(annee) AS annee, 'A' AS saison, {expand_template("median(#) AS #", CONTINUOUS[1:5])},
    {expand_template("(avg(#) > 0.5)::INT AS #", FLAGS)}, trunc(median(nb_menages))::INT AS nb_menages
FROM {OBSERVED}
"""


def _lowest_scoring_name_sql(means_sql: str, name_col: str, score_expr: str) -> str:
    return f"""(SELECT {name_col} FROM ({means_sql}) WHERE {name_col} IS NOT NULL AND {score_expr} IS NOT NULL
        ORDER BY {round_half_even(score_expr, 9)}, {name_col} LIMIT 1)"""


DATASET_SUMMARY = f"""
SELECT count(*) AS n_rows, 14 AS n_columns, count(bonne_recolte) AS n_labelled,
    min(annee) AS year_min, max(annee) AS year_max, count(DISTINCT province) AS n_provinces,
    count(DISTINCT culture) AS n_cultures,
    {_lowest_scoring_name_sql(MEAN_YIELD_BY_CROP, "culture", "-rendement_t_ha")} AS best_crop,
    {_lowest_scoring_name_sql(MEAN_YIELD_BY_CROP, "culture", "rendement_t_ha")} AS worst_crop,
    {_lowest_scoring_name_sql(MEAN_RAIN_BY_PROVINCE, "province", "-pluviometrie_mm")} AS wettest_province
FROM harvests
"""
