"""DuckDB reference queries for the ``audit`` jobs."""

from sillon.plans.common_sql import (
    DISPLAY_CROP,
    INPUTS,
    LOG,
    MODEL_NAME,
    agreement_ratio,
    expand_template,
    risk_band,
    round_half_even,
    verdict,
)
from sillon.plans.evaluation_sql import MODEL_LEADERBOARD
from sillon.plans.predictions_sql import WITH_ANCHORED_REQUESTS
from sillon.plans.quality_sql import TARGET_DISTRIBUTION

AUDIT_RECORDS = f"""{WITH_ANCHORED_REQUESTS}
SELECT request_id, strftime(submitted_at, '%Y-%m-%d %H:%M:%S') AS saved_at, {MODEL_NAME} AS modele,
    seuil, {verdict("p", "seuil")} || ' recolte' AS prediction, {risk_band("p")} AS niveau_risque,
    {round_half_even("p", 4)} AS probabilite_bonne, {round_half_even("m", 4)} AS probabilite_modele_brut,
    {round_half_even("r", 4)} AS probabilite_historique_csv, source_conformite, conformite_csv,
    {round_half_even(agreement_ratio("seuil"), 4)} AS consensus, {expand_template("#", INPUTS)}
FROM anchored
"""

LOG_EXPORT = f"""
SELECT * REPLACE (strftime(saved_at, '%Y-%m-%d %H:%M:%S') AS saved_at, {DISPLAY_CROP} AS culture)
FROM {LOG}
"""

LOG_LATEST = f"""
SELECT row_number() OVER (ORDER BY log_id DESC)::INT AS rank_no, count(*) OVER () AS log_size, *
FROM ({LOG_EXPORT}) QUALIFY rank_no <= 6
"""

FORMAT_COLUMNS = f"""
SELECT log_id, coalesce(printf('%.1f%%', probabilite_bonne * 100), '-') AS final_text,
    coalesce(printf('%.1f%%', probabilite_historique_csv * 100), '-') AS history_text,
    coalesce(replace(format('{{:,.1f}} mm', pluviometrie_mm), ',', ' '), '-') AS rain_text,
    coalesce(printf('%+.1f pts', (probabilite_bonne - probabilite_modele_brut) * 100), '-')
        AS shift_text
FROM {LOG}
"""

_CLASS_PERCENTAGE = (
    "coalesce(max(pourcentage) FILTER (lower(libelle) = '#'), 0) AS pct_#"
)
DASHBOARD_KPIS = f"""
SELECT * FROM
    (SELECT count(*) AS n_observations, count(DISTINCT province) AS n_provinces,
         count(DISTINCT culture) AS n_cultures FROM harvests),
    (SELECT {expand_template(_CLASS_PERCENTAGE, ["bonne", "mauvaise", "manquante"])} FROM ({TARGET_DISTRIBUTION})),
    (SELECT model AS best_model, auc AS best_auc FROM ({MODEL_LEADERBOARD}) WHERE rank_no = 1),
    (SELECT coalesce(max(log_size), 0) AS log_size,
         {expand_template("max(#) AS last_#", ["prediction", "province", "culture"])},
         max(probabilite_bonne) AS last_probability
     FROM ({LOG_LATEST}) WHERE rank_no = 1)
"""
