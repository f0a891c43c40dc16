"""Read and write HTML reports, one file per request at a path derived from the request ID."""

from pyspark.sql import DataFrame

from sillon.operators.html_report import extract_verdict
from sillon.runtime import num_compute_partitions
from sillon.sources.text_files import (
    fetch_text_files,
    sharded_path_sql,
    publish_text_files,
)

REPORTS_DIR_NAME = "report_pages"
FILE_NAME_EXPR = "concat('rapport_prediction_agricole_', request_id, '.html')"
_PATH_EXPR = f"{sharded_path_sql('request_id', FILE_NAME_EXPR)} AS path"


def publish_reports(pages: DataFrame, output_dir: str, dealt: bool = False) -> None:
    """Write the ``html`` of each ``request_id``, replacing all previously published reports.

    Set ``dealt`` to skip the shuffle when ``pages`` is already partitioned by request ID.
    """
    publish_text_files(
        pages.selectExpr(_PATH_EXPR, "0 AS place", "html AS text"),
        f"{output_dir}/{REPORTS_DIR_NAME}",
        dealt,
    )


def read_published_reports(requests: DataFrame, output_dir: str) -> DataFrame:
    """Read the published report for each distinct ``request_id``, skipping IDs that have none."""
    # Repartition explicitly: the IDs are so small that Spark would otherwise open many files in one task.
    request_ids = requests.select("request_id").repartition(
        num_compute_partitions(requests.sparkSession), "request_id"
    )
    paths_df = request_ids.distinct().selectExpr("request_id", _PATH_EXPR)
    return fetch_text_files(paths_df, f"{output_dir}/{REPORTS_DIR_NAME}").selectExpr(
        "request_id",
        f"{FILE_NAME_EXPR} AS file_name",
        f"{extract_verdict('string(content)')} AS prediction",
        "bigint(length(content)) AS n_bytes",
        "string(content) AS html",
    )
