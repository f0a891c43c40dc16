"""Jobs that match requests against historical harvests."""

from pyspark.sql import DataFrame, SparkSession

from sillon.domain import FLAG_COLUMNS, LABEL
from sillon.functions.scopes import scope_name
from sillon.functions.sql import to_aliased_columns
from sillon.operators import history
from sillon.operators.neighbours import NEIGHBOURS
from sillon.plans.serving import INDEX_DIR_NAME, load_or_build_history
from sillon.runtime import new_shared_path
from sillon.sources.csv_files import format_for_export
from sillon.sources.history_index import save_history
from sillon.sources.tables import read_harvests, read_requests

# Approximate search prunes cells and bounding boxes beyond this fraction of the exact search radius.
APPROX_RADIUS_FACTOR = 0.45


def labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled observations with maize spellings normalised."""
    return history.labelled_history(read_harvests(spark, data_dir))


def index_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Build and save the history search index, and return its case counts by province and crop.

    Jobs given ``output_dir`` as their ``index_dir`` read only the parts of the index relevant to their
    plots instead of scanning the observations. The index is a snapshot: rebuild it when observations change.
    """
    output_dir = output_dir or new_shared_path(spark, "index")
    save_history(
        load_or_build_history(spark, data_dir, None, k=k),
        f"{output_dir}/{INDEX_DIR_NAME}",
    )
    cases = load_or_build_history(spark, data_dir, output_dir, k=k).cases
    return cases.groupBy("province", "culture").agg(
        *to_aliased_columns(n_cases="count(*)", n_good=f"sum({LABEL})")
    )


def exact_match(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the count and success rate of each request's exact historical matches."""
    matched_df = load_or_build_history(spark, data_dir, index_dir).exact_matches(
        read_requests(spark, data_dir)
    )
    return matched_df.select("request_id", "n_matches", "match_rate", "first_row_id")


def out_of_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request values that fall outside the historical min/max range."""
    requests = read_requests(spark, data_dir)
    return history.find_out_of_range_inputs(
        requests, "request_id", labelled_history(spark, data_dir)
    )


def neighbour_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the narrowest search scope with enough historical rows for each request."""
    scopes = history.searchable_scopes(
        history.summarize_history_blocks(labelled_history(spark, data_dir))
    )
    scoped_df = history.with_search_scope(read_requests(spark, data_dir), scopes)
    return scoped_df.selectExpr(
        "request_id", f"{scope_name('scope')} AS scope", "scope_rows"
    )


def nearest_cases(
    spark: SparkSession,
    data_dir: str,
    reach: float = 1.0,
    k: int = NEIGHBOURS,
    index_dir: str | None = None,
) -> DataFrame:
    """Find each request's ``k`` nearest neighbours (25 by default) among historical harvests."""
    history_index = load_or_build_history(spark, data_dir, index_dir, k=k)
    return history_index.nearest_cases(
        read_requests(spark, data_dir), "request_id", reach
    )


def approx_nearest_cases(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    index_dir: str | None = None,
) -> DataFrame:
    """Find approximate nearest neighbours, computing far fewer distances than the exact search."""
    return nearest_cases(spark, data_dir, APPROX_RADIUS_FACTOR, k, index_dir)


def supporting_cases(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the harvests shown with each prediction: exact matches, falling back to nearest neighbours."""
    history_index = load_or_build_history(spark, data_dir, index_dir)
    cases = history_index.supporting_cases(read_requests(spark, data_dir), "request_id")
    return format_for_export(cases).selectExpr(
        "request_id",
        "rank_no",
        "row_id",
        "is_exact",
        "annee",
        "saison",
        "province",
        "culture",
        "pluviometrie_mm",
        "temperature_moy_c",
        *FLAG_COLUMNS,
        "rendement_t_ha",
        LABEL,
        "distance AS distance_reference",
    )
