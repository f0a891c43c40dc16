"""Parse, conform, validate and summarize uploaded CSV files, each with its own schema.

Processing is per line rather than per file, so one large upload is distributed across many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sillon.domain import (
    CATEGORICAL_COLUMNS,
    CONTINUOUS_COLUMNS,
    FLAG_COLUMNS,
    INPUTS,
    LABEL,
)
from sillon.functions.cleaning import (
    normalize_crop,
    parse_csv_record,
    parse_binary,
    parse_flag,
    parse_number,
)
from sillon.functions.sql import (
    inline_structs,
    case_when,
    comma_join,
    literal,
    to_aliased_columns,
    named_struct,
)
from sillon.operators.joins import lookup_join
from sillon.operators.ordering import first_rows
from sillon.runtime import precompute

BYTE_ORDER_MARK = "\ufeff"
READ_COLUMNS = (*INPUTS, LABEL)

# Warnings list at most this many extra columns, and this many unknown values per column.
MAX_EXTRA_COLUMNS_SHOWN = 8
MAX_UNKNOWN_VALUES_SHOWN = 5


@dataclass(frozen=True)
class InputSpec:
    """The known categories and default cell values for a model release's inputs."""

    categories: Mapping[str, Sequence[str]]
    defaults: Mapping[str, str]


def parse_headers(uploads_df: DataFrame) -> DataFrame:
    """Parse each upload's ``header`` into an array of column names, or null if it is empty or badly quoted."""
    header_line = (
        f"nullif(regexp_replace(header_line, {literal('^' + BYTE_ORDER_MARK)}, ''), '')"
    )
    return precompute(
        uploads_df.selectExpr("upload_id", f"{parse_csv_record(header_line)} AS header")
    )


def parse_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse each non-empty line into ``cells``, adding its ``header`` and any rejection reason in ``problem``."""
    rejection_reason = case_when(
        [
            ("header IS NULL", "'no_header'"),
            ("cells IS NULL", "'bad_quotes'"),
            ("array_size(cells) > array_size(header)", "'too_many_cells'"),
        ]
    )
    records_df = lines_df.filter("csv_line <> ''").selectExpr(
        "*", f"{parse_csv_record('csv_line')} AS cells"
    )
    return lookup_join(records_df, headers_df, "upload_id", "left").selectExpr(
        "*", f"{rejection_reason} AS problem"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and rejection reason."""
    return parsed_df.filter("problem IS NOT NULL").select(
        "line_id", "upload_id", "problem", "csv_line"
    )


def explode_cells(parsed_df: DataFrame) -> DataFrame:
    """Explode valid lines into one row per header column. Each rejected line yields one row with ``cell_no`` 0."""
    exploded_header = (
        "posexplode_outer(if(problem IS NULL, header, NULL)) AS (place, colonne)"
    )
    return parsed_df.selectExpr(
        "line_id", "upload_id", "cells", "problem", exploded_header
    ).selectExpr(
        "line_id",
        "coalesce(place + 1, 0) AS cell_no",
        "upload_id",
        "colonne",
        "get(cells, place) AS cell",
        "problem",
    )


def conform_to_schema(
    parsed_df: DataFrame, input_spec: InputSpec, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert valid lines to typed input and label columns, with all other cells in ``extra_columns``.

    Inputs missing from the file use the models' defaults. Empty cells stay null. Columns
    of ``parsed_df`` listed in ``passthrough_cols`` are preserved.
    """

    def get_column_index(name: str) -> str:
        return f"int(array_position(header, {literal(name)}) - 1)"

    def get_cell_or_default(name: str) -> str:
        default = literal(input_spec.defaults.get(name))
        return f"if({get_column_index(name)} < 0, {default}, get(cells, {get_column_index(name)}))"

    extra_indices = f"""array_except(
        sequence(0, array_size(header) - 1), array({comma_join(map(get_column_index, READ_COLUMNS))}))"""
    extras = f"transform({extra_indices}, i -> {named_struct(name='header[i]', value='get(cells, i)')})"
    typed_exprs = {
        "saison": "saison",
        "province": "province",
        "culture": normalize_crop("culture"),
        **{name: parse_number(name) for name in CONTINUOUS_COLUMNS},
        **{name: parse_flag(name) for name in FLAG_COLUMNS},
        LABEL: parse_binary(LABEL),
    }
    raw_cols = to_aliased_columns(
        **{name: get_cell_or_default(name) for name in READ_COLUMNS},
        extra_columns=extras,
    )
    return (
        parsed_df.filter("problem IS NULL")
        .select("line_id", "upload_id", *passthrough_cols, *raw_cols)
        .select(
            "line_id",
            "upload_id",
            *passthrough_cols,
            *to_aliased_columns(**typed_exprs),
            "extra_columns",
        )
    )


def find_upload_warnings(
    headers_df: DataFrame, parsed_df: DataFrame, input_spec: InputSpec
) -> DataFrame:
    """Report each upload's missing columns, extra columns and unknown categories without rejecting any data."""

    def build_column_warnings(finding: str, names_expr: str) -> str:
        warning_struct = named_struct(
            finding=literal(finding), colonne="name", unknown_value="''"
        )
        return f"transform({names_expr}, name -> {warning_struct})"

    missing = f"array_except({literal(INPUTS)}, header)"
    extra = f"slice(array_except(array_compact(header), {literal(INPUTS)}), 1, {MAX_EXTRA_COLUMNS_SHOWN})"
    findings = comma_join(
        [
            build_column_warnings("absent_column", missing),
            build_column_warnings("extra_column", extra),
        ]
    )
    header_warnings_df = headers_df.selectExpr(
        "upload_id", f"inline(concat({findings}))"
    )
    return header_warnings_df.unionByName(_unknown_values(parsed_df, input_spec))


def _unknown_values(parsed_df: DataFrame, input_spec: InputSpec) -> DataFrame:
    def build_unknown_value_struct(name: str) -> str:
        cell = f"get(cells, int(array_position(header, {literal(name)}) - 1))"
        value = normalize_crop(cell) if name == "culture" else cell
        is_known = f"array_contains({literal(input_spec.categories[name])}, {value})"
        return named_struct(
            colonne=literal(name),
            unknown_value=f"if(problem IS NULL AND NOT {is_known}, {value}, NULL)",
        )

    values_df = parsed_df.selectExpr(
        "upload_id",
        inline_structs(map(build_unknown_value_struct, CATEGORICAL_COLUMNS)),
    )
    values_df = values_df.filter("unknown_value IS NOT NULL").distinct()
    limited_df = first_rows(
        values_df, ["upload_id", "colonne"], "unknown_value", MAX_UNKNOWN_VALUES_SHOWN
    )
    return limited_df.selectExpr(
        "upload_id", "'unknown_value' AS finding", "colonne", "unknown_value"
    )


def compute_line_counts(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Compute each scored line's contribution to its upload's totals; see ``sum_counts_by_upload``."""
    return scored_df.selectExpr(
        "upload_id",
        "1L AS n_scored",
        f"bigint(prob_bonne_moyenne < {literal(threshold)}) AS n_to_watch",
        "consensus_ratio AS sum_consensus",
        "prob_bonne_moyenne AS sum_probability",
    )


def sum_counts_by_upload(counts_df: DataFrame) -> DataFrame:
    """Sum counts by upload. The output has the same columns as the input, so it supports incremental aggregation."""
    sums = {
        name: f"coalesce(sum({name}), 0)"
        for name in counts_df.drop("upload_id").columns
    }
    return counts_df.groupBy("upload_id").agg(*to_aliased_columns(**sums))


def compute_upload_stats(
    headers_df: DataFrame, parsed_df: DataFrame, scored_df: DataFrame, threshold: float
) -> DataFrame:
    """Compute each upload's mean consensus and its scored, below-threshold and rejected line counts."""
    rejected_df = get_rejected_lines(parsed_df).selectExpr(
        "upload_id", "1L AS n_unreadable"
    )
    counts_df = (
        compute_line_counts(scored_df, threshold)
        .unionByName(rejected_df, allowMissingColumns=True)
        .unionByName(
            headers_df.selectExpr("upload_id", "1L AS n_files"),
            allowMissingColumns=True,
        )
    )
    known_upload_totals_df = sum_counts_by_upload(counts_df).filter("n_files > 0")
    return known_upload_totals_df.selectExpr(
        "upload_id",
        "n_scored",
        "n_to_watch",
        "try_divide(sum_consensus, n_scored) AS mean_consensus",
        "n_unreadable",
    )
