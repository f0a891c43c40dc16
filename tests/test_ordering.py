"""Compare running totals, exact quantiles and quantile sketches with in-memory reference results."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sillon.domain import NUMERIC_COLUMNS
from sillon.functions.numbers import id_buckets
from sillon.operators.ordering import with_running_totals
from sillon.operators.quantiles import QUARTILES, summarize
from sillon.plans import exploration, quality
from tests.builders import collect_rows, read_parquet_rows


def non_missing_values(rows, column):
    values = np.array([row[column] for row in rows], float)
    return values[~np.isnan(values)]


def test_running_totals_span_nested_buckets_and_preserve_null_groups(spark):
    rng = np.random.default_rng(1)
    ids = np.unique(
        rng.integers(-(2**62), 2**62, 900) >> rng.integers(0, 60, 900)
    ).tolist()
    rows = [
        {"g": [None, "a", "a"][n % 3], "id": id_, "amount": n % 7}
        for n, id_ in enumerate(ids)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(5)
    totals_df = with_running_totals(
        df, ["g"], id_buckets("id"), "id", {"total": "amount"}
    )

    group_totals = defaultdict(int)
    for row in rows:
        group_totals[row["g"]] = row["total"] = group_totals[row["g"]] + row["amount"]
    assert collect_rows(totals_df, "id") == [
        {**row, "total_overall": group_totals[row["g"]]} for row in rows
    ]


def test_quantiles_are_exact_on_skewed_and_degenerate_distributions(spark):
    rng = np.random.default_rng(2)
    groups = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "single": [-7.5],
        "constant": [0.1] * 7,
        "around zero": [-1e-300, -0.0, 0.0, 1e-300, 5e-324, 3.0],
        "one bucket": (1e6 + rng.random(3000)).tolist(),
        "mostly one value": [2.0] * 2000 + rng.normal(2, 1e-6, 1500).tolist(),
        None: rng.normal(0, 1e4, 2001).tolist(),
    }
    rows = [
        {"g": name, "value": value}
        for name in groups
        for value in [*groups[name], None]
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist([*rows, {"g": "empty", "value": None}])
    )
    summaries = {row["g"]: row for row in collect_rows(summarize(df, ["g"], QUARTILES))}

    assert summaries.keys() == groups.keys()
    for name, values in groups.items():
        summary = summaries[name]
        quantiles = [
            summary[key] for key in ("min_value", "q25", "q50", "q75", "max_value")
        ]
        assert quantiles == pytest.approx(
            np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), 1e-15, 1e-320
        )
        assert summary["n_values"] == len(values)
        assert summary["mean_value"] == pytest.approx(np.mean(values), 1e-12)
        assert summary["squared_deviations"] / len(values) == pytest.approx(
            np.var(values), 1e-8, 1e-30
        )


def test_approximate_quartiles_are_within_rank_error(spark, medium_dir):
    harvests = read_parquet_rows(medium_dir, "harvests")
    summaries = collect_rows(quality.approx_describe_numeric(spark, medium_dir))
    assert [row["colonne"] for row in summaries] == list(NUMERIC_COLUMNS)
    for row in summaries:
        values = non_missing_values(harvests, row["colonne"])
        expected = (len(values), values.min(), values.max())
        assert (row["n_values"], row["min_value"], row["max_value"]) == expected
        for name, probability in QUARTILES.items():
            assert (values < row[name]).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (probability - 0.001) * len(
                values
            ) - 1


@pytest.mark.parametrize("data_set", ["awkward_dir", "medium_dir"])
def test_approximate_medians_are_within_rank_error_for_every_scope(
    spark, request, data_set
):
    data_dir = request.getfixturevalue(data_set)
    rows_by_segment = defaultdict(list)
    for row in read_parquet_rows(data_dir, "harvests"):
        for key in {
            (p, c) for p in (row["province"], None) for c in (row["culture"], None)
        }:
            rows_by_segment[key].append(row)
    approx_medians = collect_rows(exploration.approx_segment_medians(spark, data_dir))
    source_columns = {
        "pluie_mediane": "pluviometrie_mm",
        "superficie_mediane": "superficie_ha",
        "menages_mediane": "nb_menages",
    }

    assert len(approx_medians) == len(rows_by_segment)
    for row in approx_medians:
        segment_rows = rows_by_segment[row["province"], row["culture"]]
        scope_index = 2 * (row["province"] is not None) + (row["culture"] is not None)
        assert row["scope"] == ["all", "crop", "province", "province_crop"][scope_index]
        assert row["observations"] == len(segment_rows)
        for median_column, source_column in source_columns.items():
            values = non_missing_values(segment_rows, source_column)
            assert (row[median_column] is None) == (len(values) == 0)
            if len(values):
                max_tail_count = max(
                    (values < row[median_column]).sum(),
                    (values > row[median_column]).sum(),
                )
                assert max_tail_count <= 0.505 * len(values) + 1
