"""Jobs that fit models for analysis without publishing a release."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sillon.domain import (
    FOREST,
    LABEL,
    LOGISTIC,
    MODELS,
    PROBABILITY_COLUMNS,
    TREE,
    probability_column,
)
from sillon.operators import evaluation, inspection, learners, tuning
from sillon.operators.learners import FittedModel, HoldOut, TrainingSettings
from sillon.runtime import materialize, new_shared_path
from sillon.sources.csv_files import publish_csv, write_reports
from sillon.sources.tables import read_harvests

DEFAULT_SETTINGS = TrainingSettings()


def decision_tree(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a decision tree (default max depth 4) and score every labelled observation."""
    return _fit_and_predict(spark, data_dir, TREE, settings)


def random_forest(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a random forest (default 100 trees, max depth 10) and score every labelled observation."""
    return _fit_and_predict(spark, data_dir, FOREST, settings)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression and score every labelled observation."""
    return _fit_and_predict(spark, data_dir, LOGISTIC, DEFAULT_SETTINGS)


def model_metrics(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the three models and compare them on the hold-out set, skipping hyperparameter sweeps."""
    dataset = HoldOut.for_training(read_harvests(spark, data_dir))
    scored_df = dataset.rows
    for model_key, model in learners.fit_models(dataset, MODELS, settings).items():
        scored_df = model.with_probability(scored_df, probability_column(model_key))
    scored_df = materialize(scored_df.select("split", LABEL, *PROBABILITY_COLUMNS))
    return evaluation.hold_out_metrics(
        scored_df.filter("split = 'train'"), scored_df.filter("split = 'test'")
    )


def tree_nodes(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a decision tree and return one row per node with its split, sample count and purity."""
    tree = _fit(spark, data_dir, [TREE], settings)[TREE]
    return inspection.tree_layout(inspection.node_table(spark, tree))


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the top 20 feature importances for the decision tree and random forest, one CSV per model."""
    models = _fit(spark, data_dir, [TREE, FOREST], settings)
    reports = inspection.feature_reports(spark, models)
    write_reports(spark, reports, output_dir or new_shared_path(spark, "importance"))
    return DataFrame.union(*reports.values())


def top_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 20 largest logistic regression coefficients."""
    reports = inspection.feature_reports(
        spark, _fit(spark, data_dir, [LOGISTIC], DEFAULT_SETTINGS)
    )
    write_reports(spark, reports, output_dir or new_shared_path(spark, "coefficients"))
    (coefficients,) = reports.values()
    return coefficients


def top_influences(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each model's 14 most influential features, labelled and ordered for a bar chart."""
    return inspection.influence_chart(spark, _fit(spark, data_dir, MODELS, settings))


def cross_validation(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate random forest accuracy with stratified 5-fold cross-validation."""
    return tuning.cross_validate(read_harvests(spark, data_dir), settings)


def depth_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish a sweep of the decision tree's max depth (1 to 20 by default) to show overfitting."""
    dataset = HoldOut.for_training(read_harvests(spark, data_dir))
    sweep = tuning.sweep_depths(dataset, settings.swept_depths)
    return publish_csv(
        sweep, output_dir or new_shared_path(spark, "sweep"), "depth_sweep"
    )


def forest_size_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish random forest test accuracy by number of trees (10 to 500 by default)."""
    dataset = HoldOut.for_training(read_harvests(spark, data_dir))
    forest = learners.fit_forest(dataset, [max(settings.swept_forests)], settings)
    sweep = tuning.sweep_forest_sizes(dataset, forest, settings.swept_forests)
    return publish_csv(
        sweep, output_dir or new_shared_path(spark, "sweep"), "forest_size_sweep"
    )


def _fit(
    spark: SparkSession,
    data_dir: str,
    model_keys: Sequence[str],
    settings: TrainingSettings,
) -> Mapping[str, FittedModel]:
    dataset = HoldOut.for_training(read_harvests(spark, data_dir))
    return learners.fit_models(dataset, model_keys, settings)


def _fit_and_predict(
    spark: SparkSession, data_dir: str, model_key: str, settings: TrainingSettings
) -> DataFrame:
    dataset = HoldOut.for_training(read_harvests(spark, data_dir))
    return learners.predict(
        dataset, learners.fit_models(dataset, [model_key], settings)[model_key]
    )
