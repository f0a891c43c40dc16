"""DuckDB reference queries for the output of the streaming jobs once all input is processed."""

from sillon.plans.batches_sql import SCORE_UPLOADS
from sillon.plans.common_sql import (
    LOG,
    MODELS,
    OBSERVED,
    agreement_ratio,
    expand_template,
    verdict,
    count_good_votes,
)
from sillon.plans.predictions_sql import WITH_SCORED_REQUESTS
from sillon.plans.quality_sql import WITH_MEASURES

QUALITY_PROFILE = f"""{WITH_MEASURES}
SELECT colonne, count(*) - count(v) AS nb_manquants, count(v) AS n_values, avg(v) AS mean_value,
    stddev_samp(v) AS std_value, min(v) AS min_value, max(v) AS max_value
FROM measures GROUP BY colonne
"""

SEGMENT_MEANS = f"""
SELECT province, culture, count(*) AS observations, count(bonne_recolte) AS n_labelled,
    avg(pluviometrie_mm) AS pluie_moyenne, avg(rendement_t_ha) AS rendement_moyen,
    avg(production_totale_t) AS production_moyenne, avg(bonne_recolte) AS taux_bonne
FROM {OBSERVED} WHERE province IS NOT NULL AND culture IS NOT NULL GROUP BY ALL
"""

LOG_DAILY = f"""
SELECT saved_at::DATE AS log_day, modele, count(*) AS n_records,
    count(*) FILTER (probabilite_bonne < seuil) AS n_to_watch, avg(consensus) AS mean_consensus,
    max(log_id) AS last_log_id, arg_max(prediction, log_id) AS last_prediction
FROM {LOG} GROUP BY ALL
"""

REQUEST_SCORES = f"""{WITH_SCORED_REQUESTS}
SELECT request_id, {expand_template("# AS #_prob_bonne", MODELS)},
    {verdict(count_good_votes("seuil"), "2")} AS consensus_prediction, {agreement_ratio("seuil")} AS consensus_ratio
FROM scored
"""

UPLOAD_METRICS = f"""
SELECT upload_id, count(*) AS n_scored, count(*) FILTER (prob_bonne_moyenne < 0.5) AS n_to_watch,
    avg(consensus_ratio) AS mean_consensus, avg(prob_bonne_moyenne) AS mean_probability
FROM ({SCORE_UPLOADS}) GROUP BY upload_id
"""
