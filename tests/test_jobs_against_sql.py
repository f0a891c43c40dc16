"""Compare batch jobs expressible in SQL with DuckDB reference queries on edge-case data."""

import pytest
from sillon.plans import (
    exploration,
    predictions,
    predictions_sql,
    quality,
)
from tests.compare import assert_matches_sql, physical_plan


def assert_scalable_plan(df):
    plan = physical_plan(df)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in plan


def test_recommendations_fire_expected_rules(spark, awkward_dir):
    recommendations_df = predictions.recommendations(spark, awkward_dir)
    with_text_df = recommendations_df.filter("action_text <> '' AND reason_text <> ''")
    rules_df = with_text_df.drop("action_text", "reason_text")
    assert_matches_sql(rules_df, awkward_dir, predictions_sql.FIRED_RULES)


def test_slice_filters_are_pushed_down_to_scan(spark, small_dir):
    plan = physical_plan(
        exploration.slice_export(spark, small_dir, provinces=["a", "b"])
    )
    pushed_filters = plan[plan.index("PushedFilters") :].splitlines()[0]
    assert "GreaterThanOrEqual(annee,2018)" in pushed_filters
    assert "In(province, [a,b])" in pushed_filters


def test_report_scan_prunes_unused_columns(spark, small_dir):
    plan = physical_plan(quality.production_by_year(spark, small_dir))
    assert "ReadSchema: struct<annee:int,production_totale_t:double>" in plan
