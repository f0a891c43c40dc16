"""SQL fragments shared by the DuckDB reference queries.

The queries define each job's expected output and favour simplicity over performance. Constants
are deliberately duplicated rather than imported, so the queries also verify their values.
"""

CONTINUOUS = "annee altitude_m pluviometrie_mm temperature_moy_c superficie_ha nb_menages".split()
FLAGS = ["utilisation_engrais", "acces_irrigation"]
CATEGORICAL = ["saison", "province", "culture"]
INPUTS = CATEGORICAL + CONTINUOUS + FLAGS
MODELS = ["decision_tree", "random_forest", "logistic_regression"]

IS_MAIZE = (
    "culture IN ('Mais', 'mais', 'MAIS', 'Maïs', 'maïs', 'MaÃ¯s', 'maÃ¯s', 'MaÄ¼s')"
)
CANONICAL_CROP = f"if({IS_MAIZE}, 'Maïs', culture)"
DISPLAY_CROP = f"if({IS_MAIZE}, 'Mais', coalesce(culture, ''))"
MODEL_NAME = """CASE model_key WHEN 'decision_tree' THEN 'Arbre de decision'
    WHEN 'random_forest' THEN 'Foret aleatoire' ELSE 'Regression logistique' END"""
SELECTED_MODEL_PROBABILITY = """CASE model_key WHEN 'decision_tree' THEN decision_tree
    WHEN 'random_forest' THEN random_forest ELSE logistic_regression END"""
MEAN_PROBABILITY = "((decision_tree + random_forest + logistic_regression) / 3)"


def expand_template(template: str, names: list[str], separator: str = ", ") -> str:
    """Substitute each name for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


def union_all(template: str, names: list[str]) -> str:
    """Expand a query template for each name and combine the queries with UNION ALL."""
    return expand_template(template, names, " UNION ALL ")


def round_half_even(value: str, decimals: int) -> str:
    """Return SQL that rounds ``value`` to ``decimals`` places using half-even rounding."""
    return f"(round_even(({value}) * 1e{decimals}, 0) / 1e{decimals})"


def verdict(probability: str, threshold: str = "0.5") -> str:
    """Return SQL that maps a probability to a class label at the given threshold."""
    return f"if({probability} >= {threshold}, 'Bonne', 'Mauvaise')"


def risk_band(probability: str) -> str:
    """Return SQL that maps a probability to its risk band."""
    return f"""CASE WHEN {probability} >= 0.75e0 THEN 'Risque faible'
        WHEN {probability} >= 0.55e0 THEN 'Risque moyen' ELSE 'Risque eleve' END"""


def count_good_votes(threshold: str = "0.5") -> str:
    """Return SQL that counts the models predicting a good harvest."""
    return "(" + expand_template(f"(# >= {threshold})::INT", MODELS, " + ") + ")"


def agreement_ratio(threshold: str = "0.5") -> str:
    """Return SQL for the fraction of models that agree with the majority vote."""
    return f"(greatest({count_good_votes(threshold)}, 3 - {count_good_votes(threshold)}) / 3)"


def _clean_table(table: str, *extra_columns: str) -> str:
    double_columns = [
        "altitude_m",
        "pluviometrie_mm",
        "temperature_moy_c",
        *extra_columns,
    ]
    return f"(SELECT DISTINCT * REPLACE ({expand_template('if(isnan(#), NULL, #) AS #', double_columns)}) FROM {table})"


OBSERVED = _clean_table(
    "harvests", "superficie_ha", "rendement_t_ha", "production_totale_t"
)
REQUESTS = _clean_table("plot_requests", "superficie_ha")
SCENARIOS = _clean_table("scenarios")
LOG = _clean_table(
    "prediction_log",
    "superficie_ha",
    "probabilite_modele_brut",
    "probabilite_historique_csv",
    "consensus",
)
LABELLED = f"(SELECT * FROM {OBSERVED} WHERE bonne_recolte IS NOT NULL)"
HISTORY = f"(SELECT * REPLACE ({CANONICAL_CROP} AS culture) FROM {LABELLED})"
REQUEST_PLOTS = f"plots AS (SELECT request_id AS id, * FROM {REQUESTS})"

# CTEs that read plots(id, inputs) and define `scored`, which adds a probability column named after each model.
SCORING_CTES = f"""
given AS (
    {union_all("SELECT id, '#' AS colonne, # AS word, NULL::DOUBLE AS number FROM plots", CATEGORICAL)}
    UNION ALL {union_all("SELECT id, '#', NULL, # FROM plots", CONTINUOUS + FLAGS)}),
log_odds AS (
    SELECT id, list_sum(list(if(kind = 'categorical',
        coalesce(coefficients[list_position(categories, coalesce(word, fill_value))], 0),
        coefficients[1] * (coalesce(number, try_cast(fill_value AS DOUBLE)) - center) / spread)
        ORDER BY colonne)) AS z
    FROM given JOIN model_inputs USING (colonne) GROUP BY id),
filled AS MATERIALIZED (
    SELECT id, colonne, coalesce(word, fill_value) AS word,
        coalesce(number, try_cast(fill_value AS DOUBLE)) AS number
    FROM given JOIN model_inputs USING (colonne)),
walk AS (
    SELECT id, n.model_key, tree_no, node_path FROM plots, model_nodes n WHERE node_path = ''
    UNION ALL
    SELECT id, model_key, tree_no,
        node_path || if(if(category = '', number > threshold, word = category), 'R', 'L')
    FROM walk JOIN model_nodes USING (model_key, tree_no, node_path) JOIN filled USING (id, colonne)
    WHERE NOT is_leaf),
leaves AS (
    SELECT id, {expand_template("avg(p_good) FILTER (model_key = '#') AS #", MODELS[:2])}
    FROM walk JOIN model_nodes USING (model_key, tree_no, node_path) WHERE is_leaf GROUP BY id),
scored AS MATERIALIZED (
    SELECT * EXCLUDE (z), 1 / (1 + exp(
        -z - (SELECT coefficients[1] FROM model_inputs WHERE kind = 'intercept')
    )) AS logistic_regression
    FROM plots JOIN leaves USING (id) JOIN log_odds USING (id))
"""

_WEIGHTS = dict(zip(CONTINUOUS, (0.25, 0.75, 1.15, 0.85, 0.35, 0.30)))
_SCOPES = """unnest([1, 2, 3, 4]) AS width,
    unnest([len(province) || ':' || province || culture, culture, province, '']) AS scope_key"""


def _distance(continuous_columns: list[str]) -> str:
    return " + ".join(
        [
            *(
                f"coalesce(abs(coalesce(h.{c}, median_{c}) - p.{c}) / span_{c} * {_WEIGHTS[c]}e0, p.{c} * 0)"
                for c in continuous_columns
            ),
            *(
                f"abs(coalesce(h.{flag}, usual_{flag}) - p.{flag}) * 0.45e0"
                for flag in FLAGS
            ),
            "if(h.saison IS DISTINCT FROM p.saison, 0.18e0, 0)",
            "if(h.province IS DISTINCT FROM p.province, 0.55e0, 0)",
            "if(h.culture IS DISTINCT FROM p.culture, 0.70e0, 0)",
        ]
    )


def build_evidence_ctes(continuous_columns: list[str], k: int) -> str:
    """Build the CTEs for brute-force exact matching and k-nearest-neighbour search.

    They read ``plots(id, inputs)`` and ``history``, and define ``identical``, ``scoped``,
    ``nearest`` and ``evidence``.
    """
    return f"""
identical AS (
    SELECT id, h.row_id, h.bonne_recolte FROM plots p JOIN history h
    ON {expand_template("p.# IS NOT DISTINCT FROM h.#", CATEGORICAL, " AND ")}
    AND {expand_template("abs(p.# - h.#) <= 1e-9", continuous_columns + FLAGS, " AND ")}),
members AS (SELECT *, {_SCOPES} FROM history),
scopes AS (
    SELECT width, scope_key, count(*) AS scope_rows,
        {expand_template("coalesce(avg(#) > 0.5, false)::INT AS usual_#", FLAGS)}
    FROM members GROUP BY ALL HAVING count(*) >= 12 OR width = 4),
scoped AS (
    SELECT * FROM (SELECT *, {_SCOPES} FROM plots) JOIN scopes USING (width, scope_key)
    QUALIFY width = min(width) OVER (PARTITION BY id)),
ranges AS (
    SELECT {expand_template("median(#) AS median_#, greatest(max(#) - min(#), 1) AS span_#", CONTINUOUS)}
    FROM history),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, row_id)::INT AS rank_no
    FROM (SELECT id, h.row_id, h.bonne_recolte, {round_half_even(_distance(continuous_columns), 9)} AS distance
          FROM scoped p JOIN members h USING (width, scope_key), ranges)
    QUALIFY rank_no <= {k}),
evidence AS (
    SELECT id, coalesce(e.rate, n.rate) AS r, if(e.rate IS NULL, n.distance, 0) AS mean_distance,
        CASE WHEN e.rate IS NOT NULL THEN 'Exacte' WHEN n.rate IS NULL THEN 'Non disponible'
            WHEN n.distance <= 0.20e0 THEN 'Forte' WHEN n.distance <= 0.45e0 THEN 'Moyenne'
            ELSE 'Faible' END AS conformite_csv,
        CASE conformite_csv WHEN 'Exacte' THEN 1e0 WHEN 'Forte' THEN 0.5e0 WHEN 'Moyenne' THEN 0.4e0
            WHEN 'Faible' THEN 0.3e0 ELSE 0e0 END AS w,
        CASE w WHEN 1 THEN 'exact_match' WHEN 0 THEN 'model_only' ELSE 'blended' END
            AS source_conformite
    FROM plots
    LEFT JOIN (SELECT id, avg(bonne_recolte) AS rate FROM identical GROUP BY id) e USING (id)
    LEFT JOIN (SELECT id, avg(bonne_recolte) AS rate, avg(round(distance * 1e9)) / 1e9 AS distance
               FROM nearest GROUP BY id) n USING (id))
"""


EVIDENCE_CTES = build_evidence_ctes(CONTINUOUS, 25)


def build_anchored_ctes(
    plots_cte: str, model_probability: str, history_query: str = HISTORY
) -> str:
    """Build a WITH clause ending in ``anchored``: plots with model probability ``m`` and final probability ``p``."""
    return f"""
WITH RECURSIVE {plots_cte}, history AS {history_query}, {SCORING_CTES}, {EVIDENCE_CTES},
anchored AS (
    SELECT *, {model_probability} AS m, (1 - w) * m + w * coalesce(r, 0) AS p
    FROM scored JOIN evidence USING (id))
"""


def split(relation: str) -> str:
    """Build a subquery that adds a stratified train/test ``split`` column to a labelled relation."""
    return f"""(
    WITH sizes AS (
        SELECT bonne_recolte, count(*) AS size, sum(count(*)) OVER () AS n, (n + 4) // 5 AS places
        FROM {relation} GROUP BY bonne_recolte),
    quotas AS (
        SELECT bonne_recolte, places * size // n + (
            row_number() OVER (ORDER BY places * size % n DESC, bonne_recolte)
            <= places - sum(places * size // n) OVER ())::INT AS quota
        FROM sizes)
    SELECT * EXCLUDE (quota), if(row_number() OVER (
        PARTITION BY bonne_recolte ORDER BY md5('42:' || row_id), row_id) <= quota,
        'test', 'train') AS split
    FROM {relation} JOIN quotas USING (bonne_recolte))"""
