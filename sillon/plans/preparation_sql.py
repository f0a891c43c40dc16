"""DuckDB reference queries for the jobs in ``preparation``."""

from sillon.plans.common_sql import (
    CONTINUOUS,
    FLAGS,
    INPUTS,
    LABELLED,
    CATEGORICAL,
    REQUESTS,
    expand_template,
    split,
    union_all,
)

_TRAIN_MODE = "(SELECT # FROM train WHERE # IS NOT NULL GROUP BY # ORDER BY count(*) DESC, # LIMIT 1)"
_IMPUTED_CATEGORIES = expand_template(
    f"coalesce(#, {_TRAIN_MODE}, '') AS #", CATEGORICAL
)
_SCALED = """(# - avg(#) FILTER (split = 'train') OVER ())
    / coalesce(nullif(stddev_pop(#) FILTER (split = 'train') OVER (), 0), 1) AS #"""
_CATEGORY_LEVELS = (
    "SELECT DISTINCT '#' AS colonne, # AS level FROM imputed WHERE split = 'train'"
)

_WITH_PREPROCESSING = f"""
WITH sides AS {split(LABELLED)}, train AS (SELECT * FROM sides WHERE split = 'train'),
imputed AS (
    SELECT row_id, split, {_IMPUTED_CATEGORIES},
        {expand_template("coalesce(#, (SELECT median(#) FROM train), 0) AS #", CONTINUOUS)},
        {expand_template(f"coalesce(#, {_TRAIN_MODE}, 0) AS #", FLAGS)}
    FROM sides),
scaled AS (SELECT * REPLACE ({expand_template(_SCALED, CONTINUOUS)}) FROM imputed),
indicators AS (
    SELECT *, 'categorical__' || colonne || '_' || level AS feature,
        row_number() OVER (PARTITION BY colonne ORDER BY level)::INT - 2 AS indicator_no
    FROM ({union_all(_CATEGORY_LEVELS, CATEGORICAL)}) QUALIFY indicator_no >= 0)
"""

STRATIFIED_SPLIT = f"{_WITH_PREPROCESSING} SELECT row_id, split, {expand_template('#', INPUTS)}, bonne_recolte FROM sides"

IMPUTE_FEATURES = f"{_WITH_PREPROCESSING} SELECT * FROM imputed"

STANDARDIZE = f"{_WITH_PREPROCESSING} SELECT row_id, split, {expand_template('#', CONTINUOUS)} FROM scaled"

ONE_HOT = f"""{_WITH_PREPROCESSING}, asked AS (SELECT request_id, {_IMPUTED_CATEGORIES} FROM {REQUESTS})
SELECT request_id, colonne,
    (SELECT count(*) FROM indicators i WHERE i.colonne = given.colonne)::INT AS n_indicators,
    indicator_no, feature
FROM ({union_all("SELECT request_id, '#' AS colonne, # AS level FROM asked", CATEGORICAL)}) given
LEFT JOIN indicators USING (colonne, level)
"""

_NUMERIC_FEATURE = f"""SELECT row_id, list_position({CONTINUOUS + FLAGS}, '#') - 1 AS feature_no,
    if('#' IN {FLAGS}, 'binary__#', 'continuous__#') AS feature, imputed.#::DOUBLE AS tree_value,
    scaled.#::DOUBLE AS logistic_value FROM imputed JOIN scaled USING (row_id)"""
ASSEMBLE_FEATURES = f"""{_WITH_PREPROCESSING}, numbered AS (
    SELECT *, 7 + row_number() OVER (ORDER BY list_position({CATEGORICAL}, colonne), level)::INT AS number
    FROM indicators)
{union_all(_NUMERIC_FEATURE, CONTINUOUS + FLAGS)}
UNION ALL
SELECT row_id, number, feature, 1, 1
FROM ({union_all("SELECT row_id, '#' AS colonne, # AS level FROM imputed", CATEGORICAL)})
JOIN numbered USING (colonne, level)
"""
