"""DuckDB reference queries for the ``evidence`` jobs."""

from sillon.plans.common_sql import (
    CONTINUOUS,
    DISPLAY_CROP,
    EVIDENCE_CTES,
    HISTORY,
    REQUEST_PLOTS,
    union_all,
)

_WITH_EVIDENCE = f"WITH {REQUEST_PLOTS}, history AS {HISTORY}, {EVIDENCE_CTES}"

LABELLED_HISTORY = f"SELECT * FROM {HISTORY}"

EXACT_MATCH = f"""{_WITH_EVIDENCE}
SELECT request_id, count(row_id) AS n_matches, avg(bonne_recolte) AS match_rate,
    min(row_id) AS first_row_id
FROM plots LEFT JOIN identical USING (id) GROUP BY request_id
"""

_OUT_OF_RANGE_TEMPLATE = """SELECT request_id, '#' AS colonne, #::DOUBLE AS given_value, low, high
    FROM plots, (SELECT min(#)::DOUBLE AS low, max(#)::DOUBLE AS high FROM history)
    WHERE # < low OR # > high"""
OUT_OF_DOMAIN = f"{_WITH_EVIDENCE} {union_all(_OUT_OF_RANGE_TEMPLATE, CONTINUOUS)}"

NEIGHBOUR_SCOPE = f"""{_WITH_EVIDENCE}
SELECT id AS request_id, ['province_crop', 'crop', 'province', 'all'][coalesce(width, 4)] AS scope,
    coalesce(scope_rows, 0) AS scope_rows
FROM plots LEFT JOIN scoped USING (id)
"""

NEAREST_CASES = f"""{_WITH_EVIDENCE}
SELECT id AS request_id, rank_no, row_id, distance, bonne_recolte FROM nearest
"""

SUPPORTING_CASES = f"""{_WITH_EVIDENCE}, shown AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY row_id)::INT AS rank_no, row_id,
        true AS is_exact, 0e0 AS distance
    FROM identical QUALIFY rank_no <= 10
    UNION ALL
    SELECT id, rank_no, row_id, false, distance FROM nearest ANTI JOIN identical USING (id))
SELECT id AS request_id, rank_no, row_id, is_exact, annee, saison, province,
    {DISPLAY_CROP} AS culture, pluviometrie_mm, temperature_moy_c, utilisation_engrais,
    acces_irrigation, rendement_t_ha, bonne_recolte, distance AS distance_reference
FROM shown JOIN history USING (row_id)
"""
