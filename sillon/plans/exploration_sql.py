"""DuckDB reference queries for the ``exploration`` jobs."""

from sillon.plans.common_sql import DISPLAY_CROP, OBSERVED, REQUESTS

_FILTER_CONDITION = """annee BETWEEN year_from AND year_to
    AND (coalesce(len(provinces), 0) = 0 OR list_contains(provinces, province))
    AND (coalesce(len(cultures), 0) = 0 OR list_contains(cultures, culture))"""

SLICE_EXPORT = f"""
SELECT * REPLACE ({DISPLAY_CROP} AS culture) FROM {OBSERVED}
WHERE province IN ('Valdorine', 'Haute-Sélve', 'Mirevanne, rive est') AND annee BETWEEN 2018 AND 2023
"""

SLICE_KPIS = f"""
SELECT filter_id, count(row_id) AS n_rows, avg(pluviometrie_mm) AS pluie_moyenne,
    avg(rendement_t_ha) AS rendement_moyen, avg(bonne_recolte) AS taux_bonne
FROM data_filters LEFT JOIN {OBSERVED} ON {_FILTER_CONDITION} GROUP BY filter_id
"""

SLICE_PREVIEW = f"""
SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY row_id)::INT AS rank_no,
    h.* REPLACE ({DISPLAY_CROP} AS culture)
FROM data_filters JOIN {OBSERVED} h ON {_FILTER_CONDITION} QUALIFY rank_no <= 350
"""

_SEGMENT_STATS = """{'observations': count(*), 'pluie_mediane': median(pluviometrie_mm),
    'rendement_moyen': avg(rendement_t_ha), 'production_moyenne': avg(production_totale_t),
    'taux_bonne': avg(bonne_recolte)}"""

SEGMENT_PROFILE = f"""
WITH h AS {OBSERVED}
SELECT request_id,
    CASE WHEN of_pair IS NOT NULL THEN 'province_crop' WHEN of_province IS NOT NULL THEN 'province'
        ELSE 'all' END AS scope,
    unnest(coalesce(of_pair, of_province, of_all))
FROM (SELECT {_SEGMENT_STATS} AS of_all FROM h), {REQUESTS}
LEFT JOIN (SELECT province, culture, {_SEGMENT_STATS} AS of_pair FROM h GROUP BY ALL)
    USING (province, culture)
LEFT JOIN (SELECT province, {_SEGMENT_STATS} AS of_province FROM h GROUP BY ALL) USING (province)
"""
