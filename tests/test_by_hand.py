"""Boundary tests for decisions and summaries, using hand-computed expected values.

The models are synthetic. The tree predicts 0.9 above 800 mm of rain and 0.2 otherwise. The forest
predicts 0.3, plus 0.3 with fertiliser and 0.1 with irrigation. The logistic model's log odds equal
the temperature minus 19. The historical data covers a single plot with 50% good harvests.
"""

import math

import pytest

from sillon.domain import INPUTS_BY_TYPE, PROBABILITY_COLUMNS
from sillon.plans import exploration, predictions, quality
from tests.builders import (
    DEFAULT_PLOT,
    make_harvests,
    make_rows,
    make_requests,
    collect_rows,
    write_tables,
)


def make_stump(model_key, tree_no, feature, threshold, left_prob, right_prob):
    node = {
        "model_key": model_key,
        "tree_no": tree_no,
        "colonne": feature,
        "category": "",
        "threshold": threshold,
    }
    return [
        {
            **node,
            "node_key": f"{model_key}{tree_no}{path}",
            "node_path": path,
            "is_leaf": path != "",
            "p_good": p_good,
        }
        for path, p_good in (("", 0.5), ("L", left_prob), ("R", right_prob))
    ]


def make_model_input(name, kind):
    value = str(DEFAULT_PLOT.get(name, ""))
    return {
        "colonne": name,
        "kind": kind,
        "categories": [value] if kind == "categorical" else [],
        "default_value": value,
        "fill_value": value,
        "center": 19.0,
        "spread": 1.0,
        "coefficients": [float(name == "temperature_moy_c")],
    }


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes the given tables, with synthetic models and harvests as defaults."""
    default_tables = {
        "model_nodes": [
            *make_stump("decision_tree", 0, "pluviometrie_mm", 800.0, 0.2, 0.9),
            *make_stump("random_forest", 0, "utilisation_engrais", 0.5, 0.2, 0.8),
            *make_stump("random_forest", 1, "acces_irrigation", 0.5, 0.4, 0.6),
        ],
        "model_inputs": [
            *(
                make_model_input(name, kind)
                for kind, names in INPUTS_BY_TYPE.items()
                for name in names
            ),
            make_model_input("intercept", "intercept"),
        ],
        "harvests": make_harvests([{"bonne_recolte": 0}, {}] * 10),
    }
    return lambda **tables: write_tables(tmp_path, **default_tables | tables)


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def column(df, name, *order_by):
    return [row[name] for row in collect_rows(df, *order_by)]


def test_recommendation_rules_trigger_only_beyond_thresholds(spark, folder):
    cases = [
        ({}, ["routine_monitoring"]),
        (
            {"pluviometrie_mm": 1050.0, "temperature_moy_c": 24.0},
            ["routine_monitoring"],
        ),
        (
            {"pluviometrie_mm": 1050.1, "temperature_moy_c": 24.1},
            ["watch_drainage", "heat_stress"],
        ),
        ({"pluviometrie_mm": 850.0, "acces_irrigation": 0}, ["confirm_in_field"]),
        (
            {"pluviometrie_mm": 849.9, "acces_irrigation": 0},
            ["confirm_in_field", "find_water"],
        ),
        ({"pluviometrie_mm": 650.0}, ["verify_disagreement"]),
        ({"pluviometrie_mm": 500.0}, ["mulch_and_reschedule", "verify_disagreement"]),
        ({"pluviometrie_mm": 499.9}, ["drought_plan", "verify_disagreement"]),
        ({"temperature_moy_c": 16.0}, ["verify_disagreement"]),
        ({"temperature_moy_c": 15.9}, ["cool_variety", "verify_disagreement"]),
        (
            {"utilisation_engrais": 0},
            ["priority_follow_up", "consider_fertiliser", "verify_disagreement"],
        ),
        (
            {"utilisation_engrais": None, "pluviometrie_mm": None},
            ["routine_monitoring"],
        ),
    ]
    data_dir = folder(
        harvests=[],
        plot_requests=make_requests(
            {"acces_irrigation": 1, **plot} for plot, _ in cases
        ),
    )
    assert values(
        predictions.recommendations(spark, data_dir),
        "request_id",
        "advice_no",
        "rule_code",
    ) == [
        (request_id, advice_no, code)
        for request_id, (_, codes) in enumerate(cases, 1)
        for advice_no, code in enumerate(codes, 1)
    ]


def test_local_sensitivity_ranks_changes_by_absolute_impact(spark, folder):
    ranked = collect_rows(
        predictions.local_sensitivity(spark, folder(plot_requests=make_requests([{}]))),
        "rank_no",
    )
    assert [(row["changement"], row["impact"]) for row in ranked[:3]] == [
        ("Engrais retire", -0.3),
        ("Irrigation activee", 0.1),
        ("Pluie +100 mm", 0.0),
    ]
    assert len(ranked) == 8


def test_response_curve_steps_at_tree_split_threshold(spark, folder):
    curve_df = predictions.response_curve(
        spark, folder(plot_requests=make_requests([{"pluviometrie_mm": None}]))
    )
    assert values(curve_df, "pluviometrie", *PROBABILITY_COLUMNS) == [
        pytest.approx((rain, 0.9 if rain > 800 else 0.2, 0.6, 1 / (1 + math.exp(-1))))
        for rain in range(350, 1351, 50)
    ]


def test_interventions_are_anchored_independently_by_default(spark, folder):
    data_dir = folder(plot_requests=make_requests([{"utilisation_engrais": 0}]))
    raw_df = predictions.intervention_table(spark, data_dir, anchored=False)
    assert column(raw_df, "gain", "variant_no") == [0, 0, 0.3, 0.1, 0.4, 0.4]
    # The historical rate has weight 0.4 when one flag differs and 0.3 beyond that. Fertiliser alone is an exact match.
    anchored_df = predictions.intervention_table(spark, data_dir)
    assert column(anchored_df, "probability", "variant_no") == pytest.approx(
        [0.38, 0.36, 0.5, 0.43, 0.62, 0.64]
    )


def test_what_if_clamps_rainfall_at_zero_and_preserves_unspecified_practices(
    spark, folder
):
    requests = make_requests(
        [
            {
                "model_key": "decision_tree",
                "rain_delta": -2000.0,
                "temp_delta": 1.5,
                "sim_irrigation": 1,
            }
        ]
    )
    (row,) = predictions.what_if(spark, folder(plot_requests=requests)).collect()
    assert tuple(row) == pytest.approx(
        (1, 0.0, 21.5, 1, 1, 0.5, 0.7 * 0.2 + 0.3 * 0.5, -0.21, "Risque eleve")
    )


def test_province_outlook_counts_plots_reaching_threshold_per_practice(spark, folder):
    data_dir = folder(
        plot_requests=make_requests(
            [{"utilisation_engrais": 0}, {"utilisation_engrais": 0, "seuil": 0.6}, {}]
        )
    )
    (row,) = predictions.province_outlook(spark, data_dir).collect()
    assert tuple(row) == pytest.approx(("Valdorine", 3, 0.42, 2, 1, 0, 2, 0.62 - 0.38))


def test_request_validation_bounds_are_inclusive(spark, folder):
    min_request = {
        "annee": 2015,
        "altitude_m": 0.0,
        "superficie_ha": 0.01,
        "nb_menages": 1,
    }
    max_request = {
        "annee": 2035,
        "pluviometrie_mm": 2000.0,
        "temperature_moy_c": 45.0,
        "nb_menages": 10_000,
    }
    invalid_request = {
        "annee": 2036,
        "superficie_ha": 0.009,
        "culture": "Mais",
        "acces_irrigation": None,
    }
    violations_df = predictions.request_violations(
        spark,
        folder(
            plot_requests=make_requests([min_request, max_request, invalid_request])
        ),
    )
    assert values(violations_df, "*") == [
        (3, "acces_irrigation", "missing", None, None),
        (3, "annee", "above", 2036, 2035),
        (3, "culture", "unknown", None, None),
        (3, "superficie_ha", "below", 0.009, 0.01),
    ]


def test_slice_kpis_previews_and_segment_profiles(spark, folder):
    harvest_rows = [
        {"annee": 2018, "pluviometrie_mm": 100.0, "rendement_t_ha": 1.0},
        {
            "annee": 2019,
            "pluviometrie_mm": 200.0,
            "rendement_t_ha": None,
            "bonne_recolte": 0,
        },
        {
            "annee": 2020,
            "pluviometrie_mm": 900.0,
            "rendement_t_ha": 4.0,
            "culture": "Riz",
            "bonne_recolte": None,
        },
        {
            "annee": 2019,
            "pluviometrie_mm": None,
            "rendement_t_ha": 7.0,
            "province": "Ailleurs",
        },
    ]
    filters = [
        {"provinces": ["Valdorine"] * 2},
        {"cultures": ["Maïs"], "year_from": 2018},
        {"cultures": ["rien"]},
    ]
    data_dir = folder(
        harvests=make_harvests(harvest_rows),
        data_filters=make_rows(
            "filter_id", {"year_from": 2019, "year_to": 2020}, filters
        ),
        plot_requests=make_requests(
            [{}, {"culture": "rien"}, {"province": "nulle part"}]
        ),
    )
    kpis = values(exploration.slice_kpis(spark, data_dir), "*")
    assert kpis == [(1, 2, 550, 4, 0), (2, 3, 150, 4, 2 / 3), (3, 0, None, None, None)]
    previews = values(
        exploration.slice_preview(spark, data_dir), "filter_id", "rank_no", "row_id"
    )
    assert previews == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 2), (2, 3, 4)]
    assert values(exploration.segment_profile(spark, data_dir), "*") == [
        (1, "province_crop", 2, 150, 1, 4, 0.5),
        (2, "province", 3, 200, 2.5, 4, 0.5),
        (3, "all", 4, 200, 4, 4, 2 / 3),
    ]


def test_box_plot_whiskers_extend_to_one_and_a_half_iqr(spark, folder):
    yields = [3.9, 4.0, 10.0, 11.0, 12.0, 13.0, 14.0, 19.0, 20.1]
    stats_df = quality.box_stats(
        spark,
        folder(harvests=make_harvests({"rendement_t_ha": value} for value in yields)),
    )
    assert values(stats_df, "*") == [("Maïs", 9, 10, 12, 14, 4, 19, 2)]
