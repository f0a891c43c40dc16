"""Tests for jobs with unlabelled, single-class or empty input."""

import pytest

from sillon.plans import predictions, quality
from sillon.sources.tables import SCHEMAS
from tests.builders import make_harvests, collect_rows, read_parquet_rows, write_tables


def get_job_name(job):
    return job.__name__


@pytest.fixture(scope="module")
def no_harvests_dir(small_dir, tmp_path_factory):
    tables = {name: read_parquet_rows(small_dir, name) for name in SCHEMAS}
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **tables | {"harvests": [], "prediction_log": []}
    )


def test_summary_statistics_include_all_columns_for_empty_input(spark, no_harvests_dir):
    for job in (quality.describe_numeric, quality.approx_describe_numeric):
        summary_rows = collect_rows(job(spark, no_harvests_dir))
        assert [(row["n_values"], row["q50"]) for row in summary_rows] == [
            (0, None)
        ] * 11
    correlation_rows = collect_rows(quality.correlation_matrix(spark, no_harvests_dir))
    assert [(row["n_pairs"], row["correlation"]) for row in correlation_rows] == [
        (0, None)
    ] * 121
