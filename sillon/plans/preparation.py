"""Jobs that expose each preprocessing step, from observations to the feature matrix."""

from pyspark.sql import DataFrame, SparkSession

from sillon.domain import CONTINUOUS_COLUMNS, LABEL
from sillon.operators import splitting
from sillon.operators.learners import HoldOut
from sillon.sources.tables import read_harvests, read_requests


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled observations 80/20 into train and test sets with exact class counts."""
    return splitting.stratified_split(read_harvests(spark, data_dir))


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values with the training set's medians and modes."""
    holdout = HoldOut(stratified_split(spark, data_dir))
    return holdout.encoder.impute(holdout.rows).drop(LABEL)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the continuous features using the training set's mean and standard deviation."""
    holdout = HoldOut(stratified_split(spark, data_dir))
    return holdout.encoder.standardize(holdout.rows).select(
        "row_id", "split", *CONTINUOUS_COLUMNS
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the requests' categorical features using the training set's levels."""
    holdout = HoldOut(stratified_split(spark, data_dir))
    return holdout.encoder.indicators(read_requests(spark, data_dir), "request_id")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the named feature matrix that the models are trained and tested on."""
    holdout = HoldOut(stratified_split(spark, data_dir))
    return holdout.encoder.matrix(holdout.rows, "row_id")
