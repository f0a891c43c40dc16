"""Helpers for comparing job results with DuckDB and inspecting query plans."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from sillon.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in (*SCHEMAS, "documents", "pages"):
        path = table_path(data_dir, name)
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles must agree to nine decimals."""
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    ), f"{actual.schema}\n--\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in double_columns:
            is_close = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-11, 1.1e-9
            )
            matches = is_close | (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{name} differs on {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` equals the result of running ``query`` in DuckDB on the tables in ``data_dir``."""
    assert_tables_equal(
        df.toArrow(), connect_duckdb(data_dir).sql(query).to_arrow_table()
    )


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def intermediate_results() -> Iterator[list[DataFrame]]:
    """Capture DataFrames checkpointed or collected in this context, since the final plan omits their lineage."""
    captured = []

    def make_spy(action):
        return lambda df: captured.append(df) or action(df)

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "toArrow", "collect"):
            patch.setattr(DataFrame, name, make_spy(getattr(DataFrame, name)))
        yield captured


def shuffled_rows(executed: DataFrame) -> int:
    """Return the total number of shuffle records written by an already executed DataFrame."""

    def count_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    return count_shuffle_records(executed._jdf.queryExecution().executedPlan())
