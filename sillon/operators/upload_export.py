"""Format scored lines as one CSV export per upload, preserving the source file's column layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sillon.domain import INPUTS, LABEL
from sillon.functions.cleaning import format_csv_record, format_crop
from sillon.functions.sql import columns, comma_join, literal

# Unlike the other result columns, this one is exported only if the file has a label column.
OBSERVED_CLASS = "cible_observee"


def with_export_cells(scored_df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Add each line's ``export_names`` and ``export_cells``, and the passthrough subset ``extra_cells``.

    The file's original columns come first, followed by any missing input and result columns. The first occurrence
    of an input or result name holds the computed value. All other columns are extras and pass through unchanged.
    """
    computed_cols = [*INPUTS, *result_cols]
    values = comma_join(
        format_crop(name) if name == "culture" else f"string({name})"
        for name in computed_cols
    )
    excluded_name = f"if(array_position(header, {literal(LABEL)}) > 0, '', {literal(OBSERVED_CLASS)})"
    names = f"concat(header, array_except(array_remove({literal(computed_cols)}, _unwanted), header))"
    # Only names from the original header can be duplicates.
    is_computed = "name <> _unwanted AND (i >= array_size(header) OR array_position(header, name) = i + 1)"
    source_index = f"find_in_set(name, {literal(','.join(computed_cols))})"
    source_indices = (
        f"transform(export_names, (name, i) -> if({is_computed}, {source_index}, 0))"
    )
    # Bind the values to a lambda argument so they are formatted once per line rather than once per cell.
    cells = "transform(_sources, (at, i) -> if(at > 0, texts[at - 1], get(cells, i)))"
    return (
        scored_df.withColumns(columns(_unwanted=excluded_name))
        .withColumns(columns(export_names=names))
        .withColumns(columns(_sources=source_indices))
        .withColumns(
            columns(
                export_cells=f"transform(array(array({values})), texts -> {cells})[0]"
            )
        )
        .withColumns(
            columns(extra_cells="filter(export_cells, (cell, i) -> _sources[i] = 0)")
        )
        .drop("_unwanted", "_sources")
    )


def format_export_lines(export_df: DataFrame) -> DataFrame:
    """Return each upload's CSV ``text``, one row per record. The header has a null ``place`` so it sorts first."""
    headers_df = export_df.select("upload_id", "export_names").distinct()
    return export_df.selectExpr(
        "upload_id", "line_id AS place", f"{format_csv_record('export_cells')} AS text"
    ).union(
        headers_df.selectExpr("upload_id", "NULL", format_csv_record("export_names"))
    )
