"""Data profiling and data quality jobs for the harvest observations."""

from pyspark.sql import DataFrame, SparkSession

from sillon.domain import CATEGORICAL_COLUMNS, LABEL, NUMERIC_COLUMNS, NUMERIC_INPUTS
from sillon.operators import correlation, profiling
from sillon.operators.data_profile import DataProfile
from sillon.operators.quantiles import QUARTILES, summarize, summarize_columns
from sillon.runtime import new_shared_path
from sillon.sources.csv_files import write_reports
from sillon.sources.tables import read_harvests


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the observations."""
    return profiling.count_missing_values(_tally(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    stats_df = summarize_columns(
        read_harvests(spark, data_dir), NUMERIC_COLUMNS, QUARTILES
    )
    return profiling.describe(stats_df, NUMERIC_COLUMNS)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the numeric columns in one pass, using approximate quartiles with at most 0.1% rank error."""
    return profiling.describe_approximately(
        read_harvests(spark, data_dir), NUMERIC_COLUMNS
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of good, bad and unlabelled harvests."""
    return profiling.class_balance(_tally(spark, data_dir, LABEL))


def mean_yield_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the crops by mean yield."""
    return profiling.rank_groups_by_mean(
        _tally(spark, data_dir, "culture"), "culture", "rendement_t_ha"
    )


def mean_rain_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the provinces by mean rainfall."""
    return profiling.rank_groups_by_mean(
        _tally(spark, data_dir, "province"), "province", "pluviometrie_mm"
    )


def production_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum production by year."""
    return profiling.sum_by_group(
        _tally(spark, data_dir, "annee"), "annee", "production_totale_t"
    )


def success_rate_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of good harvests with and without fertiliser."""
    return profiling.success_rate(
        _tally(spark, data_dir, "utilisation_engrais"), "utilisation_engrais", "engrais"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns."""
    return correlation.correlation_matrix(
        read_harvests(spark, data_dir), NUMERIC_COLUMNS
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of yield for each crop."""
    harvests_df = read_harvests(spark, data_dir)
    quartiles_df = summarize(
        harvests_df.selectExpr("culture", "rendement_t_ha AS value"),
        ["culture"],
        QUARTILES,
    )
    return profiling.compute_box_plot_stats(
        harvests_df, "culture", "rendement_t_ha", quartiles_df
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct seasons, provinces and crops in sorted order."""
    return profiling.vocabulary(read_harvests(spark, data_dir), CATEGORICAL_COLUMNS)


def feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default feature values a model release uses for columns missing from a file."""
    return profiling.compute_input_defaults(
        summarize_columns(read_harvests(spark, data_dir), NUMERIC_INPUTS)
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset in one row: size, year range, best and worst crop, wettest province."""
    return profiling.summarize_dataset(
        _tally(spark, data_dir, "province", "culture", "annee")
    )


def data_quality_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the nine quality and exploration reports as CSV, and return the dataset summary."""
    profile = DataProfile(read_harvests(spark, data_dir))
    write_reports(
        spark, profile.reports(), output_dir or new_shared_path(spark, "quality")
    )
    return profile.summary()


def _tally(spark: SparkSession, data_dir: str, *groups: str) -> DataFrame:
    return profiling.tally(read_harvests(spark, data_dir).drop("row_id"), groups)
