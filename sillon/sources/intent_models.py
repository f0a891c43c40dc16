"""Save and load the intent model: one directory holding its classes, vocabulary and classifier."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from sillon.operators.intents import IntentModel
from sillon.runtime import precompute
from sillon.sources.storage import replacing
from sillon.sources.tables import table_path


def save_intent_model(spark: SparkSession, model: IntentModel, folder: str) -> None:
    """Save the model under ``folder``, replacing any existing one."""
    with replacing(spark, f"{folder}/intent_model") as staging_dir:
        model.classes.write.parquet(table_path(staging_dir, "classes"))
        model.vocabulary.write.parquet(table_path(staging_dir, "terms"))
        model.classifier.save(f"{staging_dir}/classifier")


def load_intent_model(spark: SparkSession, folder: str) -> IntentModel:
    """Load the model saved under ``folder``."""
    model_dir = f"{folder}/intent_model"
    classes, vocabulary = (
        precompute(spark.read.parquet(table_path(model_dir, name)))
        for name in ("classes", "terms")
    )
    return IntentModel(
        classes, vocabulary, LogisticRegressionModel.load(f"{model_dir}/classifier")
    )
