"""Read and write CSV reports and exports, preserving whitespace, quotes and line breaks in fields."""

import csv
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline
from pyspark.sql.types import StructField, StructType

from sillon.functions.cleaning import format_crop
from sillon.functions.sql import columns, comma_join, to_aliased_columns
from sillon.operators.ordering import with_rank
from sillon.runtime import run_concurrently, materialize
from sillon.sources.csv_records import FILE_POSITION_COLUMNS, split_csv_files
from sillon.sources.storage import find_published_path, replacing
from sillon.sources.tables import empty_table, nan_as_null

# Spark reads each multiline CSV file in a single task. Files above this size are split first.
ONE_TASK_BYTES = 256 * 1024 * 1024
# Maximum rows per exported file, which keeps files well under ONE_TASK_BYTES.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_for_export(frame: DataFrame) -> DataFrame:
    """Format the crop column for export."""
    return frame.withColumns(columns(culture=format_crop("culture")))


def write_csv(frame: DataFrame, output_dir: str, name: str) -> None:
    """Write the report ``name`` under ``output_dir``, overwriting any previous version."""
    with replacing(frame.sparkSession, f"{output_dir}/{name}") as target_path:
        frame.write.options(
            **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
        ).csv(target_path)


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write multiple reports concurrently."""
    writes = [
        partial(write_csv, frame, output_dir, name) for name, frame in reports.items()
    ]
    run_concurrently(spark, *writes)


def publish_csv(frame: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a report and return the rows written, computing them only once."""
    frame = materialize(frame)
    write_csv(frame, output_dir, name)
    return frame


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    number_as: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files with an explicit schema, matching columns by case-insensitive header name.

    Column order may differ between files. A missing column or a value of the wrong type fails the
    job to prevent silent data loss. Only the ``number_as`` column may be missing, and only if all
    files omit it; it is then filled with row numbers in file order. Set ``line_breaks=False`` when
    there are no multiline fields to avoid a shuffle for large files.
    """
    fields = StructType.fromDDL(schema).fields
    layouts = _group_files_by_layout(spark, path, line_breaks)
    if not layouts:
        return empty_table(spark, schema)
    needs_row_numbers = number_as and not any(
        number_as in header for header, _, _ in layouts
    )
    required_cols = [
        field.name
        for field in fields
        if not (needs_row_numbers and field.name == number_as)
    ]

    def read_file_group(
        header: Sequence[str], is_large: bool, paths: list[str]
    ) -> DataFrame:
        if missing_cols := [name for name in required_cols if name not in header]:
            raise ValueError(
                f"CSV files such as {paths[0]} lack the column(s): {', '.join(missing_cols)}."
            )
        raw_schema = comma_join(f"cell{index} STRING" for index in range(len(header)))
        if is_large:
            records_df, files_df = split_csv_files(spark, paths)
            if invalid := files_df.filter("NOT is_utf8").first():
                raise ValueError(f"{invalid.file} is not in UTF-8.")
            records_df = records_df.filter("record_no > 0")
            position_cols = to_aliased_columns(
                file_path="file",
                file_split="shiftright(record_no, 20)",
                file_place="record_no",
            )
            parsed_df = records_df.select(
                *position_cols,
                inline(array(from_csv("csv_line", raw_schema, {"escape": '"'}))),
            )
        else:
            options = {**_CSV_OPTIONS, "multiLine": line_breaks, "lineSep": None}
            parsed_df = spark.read.csv(paths, raw_schema, **options).selectExpr(
                *FILE_POSITION_COLUMNS, "*"
            )
        data_cols = to_aliased_columns(
            **{name: f"cell{header.index(name)}" for name in required_cols}
        )
        return parsed_df.select("file_path", "file_split", "file_place", *data_cols)

    raw_df = reduce(DataFrame.union, (read_file_group(*layout) for layout in layouts))
    if needs_row_numbers:
        numbered_df = with_rank(
            materialize(raw_df), [], ["file_path", "file_split"], "file_place"
        )
        raw_df = numbered_df.withColumns(columns(**{number_as: "string(rank_no)"}))
    return nan_as_null(raw_df.selectExpr(*map(_cast_field_sql, fields)))


def read_optional_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV report, or return an empty DataFrame if it has not been published yet."""
    published_path = find_published_path(spark, path)
    return (
        read_csv(spark, published_path, schema)
        if published_path
        else empty_table(spark, schema)
    )


def _group_files_by_layout(
    spark: SparkSession, path: str, line_breaks: bool
) -> list[tuple[list[str], bool, list[str]]]:
    """Group files by their lowercased header and by whether they need to be split."""
    lines_df = spark.read.text(path).selectExpr(
        *FILE_POSITION_COLUMNS, "_metadata.file_size", "value"
    )
    groups_df = (
        lines_df.filter("file_split = 0 AND trim(value) <> ''")
        .groupBy(
            "file_path",
            *to_aliased_columns(
                large=f"{line_breaks} AND file_size > {ONE_TASK_BYTES}"
            ),
        )
        .agg(*to_aliased_columns(header="lower(min_by(value, file_place))"))
        .groupBy("header", "large")
        .agg(*to_aliased_columns(uris="collect_list(file_path)"))
    )
    return [
        (next(csv.reader([header])), is_large, list(map(unquote, uris)))
        for header, is_large, uris in groups_df.collect()
    ]


def _cast_field_sql(field: StructField) -> str:
    raw_expr = f"nullif({field.name}, '')"
    data_type = field.dataType.simpleString()
    if data_type == "string":
        return f"{raw_expr} AS {field.name}"
    cast_expr = f"try_cast({raw_expr} AS {data_type})"
    if data_type == "int":
        # Spreadsheets export integers as '1.0' when the column has missing values.
        double_expr = f"try_cast({raw_expr} AS DOUBLE)"
        cast_expr = f"if({double_expr} = rint({double_expr}), try_cast({double_expr} AS INT), NULL)"
    error_expr = (
        f"raise_error(concat('{field.name} is not of type {data_type}: ', {raw_expr}))"
    )
    return f"if({raw_expr} <> 'NaN', coalesce({cast_expr}, {error_expr}), NULL) AS {field.name}"
