"""Loaders for the scoring jobs' inputs: a model release and the history used for anchoring."""

from pyspark.sql import DataFrame, SparkSession

from sillon.domain import DEFAULT_ROLES, Roles
from sillon.operators.anchoring import History
from sillon.operators.neighbours import NEIGHBOURS
from sillon.operators.scoring import Models
from sillon.sources.history_index import load_history
from sillon.sources.releases import Release
from sillon.sources.tables import read_harvests, read_requests

INDEX_DIR_NAME = "history_index"


def load_or_build_history(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None,
    roles: Roles = DEFAULT_ROLES,
    k: int = NEIGHBOURS,
) -> History:
    """Load the history saved by ``index_history``, or build it from ``data_dir`` if ``index_dir`` is None."""
    if index_dir is None:
        return History(read_harvests(spark, data_dir), roles=roles, count=k)
    history = load_history(spark, f"{index_dir}/{INDEX_DIR_NAME}")
    if (history.index.roles, history.index.count) != (roles, k):
        raise ValueError(
            f"The index in {index_dir} was built for other inputs, or not for {k} neighbours."
        )
    return history


def load_serving_inputs(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None,
    index_dir: str | None,
    k: int = NEIGHBOURS,
) -> tuple[DataFrame, Models, History]:
    """Load the requests, models and history. ``models_dir`` defaults to ``data_dir``."""
    release = Release(spark, models_dir or data_dir)
    return (
        read_requests(spark, data_dir),
        release.models,
        load_or_build_history(spark, data_dir, index_dir, release.roles, k),
    )
