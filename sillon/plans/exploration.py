"""Jobs that load, filter and export observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sillon.functions.scopes import scope_name
from sillon.operators import segments, slices
from sillon.runtime import new_shared_path
from sillon.sources.csv_files import format_for_export, read_csv, write_csv
from sillon.sources.storage import publish_parquet
from sillon.sources.tables import (
    SCHEMAS,
    read_harvests,
    read_requests,
    read_table,
    table_path,
)

# Default filters for slice_export.
EXPORTED_PROVINCES = ("Valdorine", "Haute-Sélve", "Mirevanne, rive est")
EXPORTED_YEARS = (2018, 2023)


def import_harvests(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Load observations from CSV files into the typed ``harvests`` table that other jobs read.

    Rows are assigned sequential IDs if the files have no ``row_id`` column.
    """
    output_dir = output_dir or new_shared_path(spark, "import")
    observations = read_csv(spark, csv_dir, SCHEMAS["harvests"], "row_id", line_breaks)
    return publish_parquet(observations, table_path(output_dir, "harvests"))


def slice_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    provinces: Sequence[str] = EXPORTED_PROVINCES,
    crops: Sequence[str] = (),
    years: Sequence[int] = EXPORTED_YEARS,
) -> DataFrame:
    """Filter observations by province, crop and year range, export them as CSV and return them."""
    filtered_df = slices.select_slice(
        read_harvests(spark, data_dir), provinces, crops, years
    )
    export_df = format_for_export(filtered_df)
    write_csv(
        export_df, output_dir or new_shared_path(spark, "slice"), "selected_harvests"
    )
    return export_df


def slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, mean rainfall, mean yield and success rate for each saved filter."""
    filters = read_table(spark, data_dir, "data_filters")
    return slices.compute_slice_stats(filters, read_harvests(spark, data_dir))


def slice_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 350 observations matching each saved filter."""
    filters = read_table(spark, data_dir, "data_filters")
    return format_for_export(
        slices.preview_slices(filters, read_harvests(spark, data_dir))
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median rainfall, mean yield and success rate for each request's province and crop."""
    requests = read_requests(spark, data_dir)
    return segments.with_segment_profile(
        requests, read_harvests(spark, data_dir)
    ).selectExpr(
        "request_id",
        f"{scope_name('scope')} AS scope",
        "observations",
        "pluie_mediane",
        "rendement_moyen",
        "production_moyenne",
        "taux_bonne",
    )


def approx_segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of rainfall, area and households by province, crop, both and overall."""
    return segments.approximate_scope_medians(read_harvests(spark, data_dir))
