"""Model releases: the ``model_inputs`` and ``model_nodes`` tables, plus a JSON profile.

Training writes the same tables that serving reads. They hold plain numbers and strings, so a
release can be inspected with SQL and does not depend on the Spark version that produced it.

Each release is published to an immutable, timestamped directory under ``releases``. It is committed
only once its ``_SUCCESS`` marker is written, so partial writes are ignored. A directory resolves to
its latest release, or to its own two tables if it has no releases. Pass a timestamped directory to
serve an earlier release.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict
from functools import cached_property, partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sillon.domain import (
    CATEGORICAL_COLUMNS,
    FOREST,
    INPUTS_BY_TYPE,
    INPUTS,
    LOGISTIC,
    TREE,
    Roles,
)
from sillon.functions.sql import literal
from sillon.operators.inspection import node_table
from sillon.operators.learners import FittedModel, FittedLogistic
from sillon.operators.scoring import ModelInput, Models
from sillon.operators.stored_trees import StoredTrees
from sillon.operators.uploads import InputSpec
from sillon.runtime import run_concurrently
from sillon.sources.storage import (
    exists,
    is_committed,
    create_marker_file,
    glob_paths,
    new_timestamped_id,
)
from sillon.sources.tables import SCHEMAS, read_table, table_path

INTERCEPT = "intercept"
RELEASES_DIR_NAME = "releases"
MODEL_TABLES = ("model_inputs", "model_nodes")


class MissingModelError(FileNotFoundError):
    """Raised when a model release is missing or incomplete."""

    def __init__(self, artifact: str, folder: str) -> None:
        super().__init__(
            f"Found no {artifact} in {folder}. Run the training job to publish the models."
        )


class Release:
    """The release that ``folder`` currently resolves to. Artifacts load lazily, from that release only.

    Only the publishing job should set ``allow_uncommitted`` to open a release before it is committed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, allow_uncommitted: bool = False
    ) -> None:
        markers = glob_paths(spark, f"{folder}/{RELEASES_DIR_NAME}", "*/_SUCCESS")
        self._spark = spark
        self.folder = markers[-1].rpartition("/")[0] if markers else folder.rstrip("/")
        if self.folder.split("/")[-2:-1] == [RELEASES_DIR_NAME] and not (
            allow_uncommitted or is_committed(spark, self.folder)
        ):
            raise MissingModelError("complete release", folder)

    @cached_property
    def models(self) -> Models:
        """The logistic regression, decision tree and random forest models."""
        tree_loaders = (partial(self._load_trees, key) for key in (TREE, FOREST))
        inputs, tree, forest = run_concurrently(
            self._spark, lambda: self._inputs, *tree_loaders
        )
        return Models(
            inputs, inputs[INTERCEPT].coefficients[0], {TREE: tree, FOREST: forest}
        )

    @cached_property
    def profile(self) -> dict[str, Any]:
        """The JSON profile, falling back to the roles, categories and defaults in the model tables."""
        if exists(self._spark, f"{self.folder}/profile"):
            return json.loads(
                self._spark.read.text(f"{self.folder}/profile").first().value
            )
        inputs = self._inputs
        return {
            "roles": {
                kind: [name for name in INPUTS if inputs[name].kind == kind]
                for kind in INPUTS_BY_TYPE
            },
            "categories": {
                name: inputs[name].categories for name in CATEGORICAL_COLUMNS
            },
            "defaults": {name: inputs[name].default_value or None for name in INPUTS},
        }

    @property
    def roles(self) -> Roles:
        """The input columns, grouped by type, used to match plots against history."""
        return Roles(
            **{kind: tuple(self.profile["roles"][kind]) for kind in INPUTS_BY_TYPE}
        )

    @property
    def expectations(self) -> InputSpec:
        """The default values and the categories known to the models. The profile may list more categories."""
        return InputSpec(
            {name: self._inputs[name].categories for name in CATEGORICAL_COLUMNS},
            {
                name: str(value)
                for name, value in self.profile["defaults"].items()
                if value is not None
            },
        )

    def publish_copy(self, folder: str) -> None:
        """Publish a copy of the models and profile as the latest release under ``folder``."""
        with publishing(self._spark, folder) as release_dir:
            for name in MODEL_TABLES:
                self._table(name).write.parquet(table_path(release_dir, name))
            save_profile(self._spark, self.profile, release_dir)

    @cached_property
    def _inputs(self) -> dict[str, ModelInput]:
        required_names = (*INPUTS, INTERCEPT)
        rows = (
            self._table("model_inputs")
            .filter(f"array_contains({literal(required_names)}, colonne)")
            .take(len(required_names))
        )
        inputs = {row.colonne: ModelInput(**row.asDict()) for row in rows}
        if missing_names := [name for name in required_names if name not in inputs]:
            raise MissingModelError(
                f"parameters for {', '.join(missing_names)}", self.folder
            )
        return inputs

    def _load_trees(self, model_key: str) -> StoredTrees:
        try:
            return StoredTrees(
                self._table("model_nodes").filter(f"model_key = {literal(model_key)}")
            )
        except LookupError as error:
            raise MissingModelError(f"complete {model_key}", self.folder) from error

    def _table(self, name: str) -> DataFrame:
        if not exists(self._spark, table_path(self.folder, name)):
            raise MissingModelError(f"table {name}", self.folder)
        return read_table(self._spark, self.folder, name)


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new release path and commit it as the latest release if the block succeeds."""
    release_dir = f"{folder}/{RELEASES_DIR_NAME}/{new_timestamped_id()}"
    yield release_dir
    create_marker_file(spark, f"{release_dir}/_SUCCESS")


def save_models(
    spark: SparkSession,
    models: Mapping[str, FittedModel],
    defaults: Mapping[str, Any],
    folder: str,
) -> None:
    """Write the three fitted models and their preprocessing parameters to an uncommitted release."""
    inputs = pa.Table.from_pylist(
        [asdict(row) for row in _build_model_input_rows(models[LOGISTIC], defaults)]
    )
    node_dfs = [
        node_table(spark, models[key]).selectExpr(
            f"concat_ws('/', {literal(key)}, string(tree_no), node_path) AS node_key",
            f"{literal(key)} AS model_key",
            "tree_no",
            "node_path",
            "is_leaf",
            "colonne",
            "category",
            "coalesce(threshold, 0) AS threshold",
            "p_good",
        )
        for key in (TREE, FOREST)
    ]
    tables = {
        "model_nodes": reduce(DataFrame.union, node_dfs),
        "model_inputs": spark.createDataFrame(inputs, SCHEMAS["model_inputs"]),
    }
    for name, table in tables.items():
        table.hint("rebalance").write.parquet(table_path(folder, name))


def save_profile(spark: SparkSession, profile: Mapping[str, Any], folder: str) -> None:
    """Write a release's profile as one JSON document. NaN is rejected because it is not valid JSON."""
    profile_json = json.dumps(profile, ensure_ascii=False, allow_nan=False)
    spark.createDataFrame(pa.table({"value": [profile_json]})).write.text(
        f"{folder}/profile"
    )


def _build_model_input_rows(
    logistic: FittedLogistic, defaults: Mapping[str, Any]
) -> list[ModelInput]:
    encoder = logistic.encoder
    # The first level of a categorical input is the reference: it has no indicator, so its coefficient is 0.
    coefficients = {
        name: [0.0] if name in CATEGORICAL_COLUMNS else [] for name in INPUTS
    }
    for feature, coefficient in zip(encoder.features, logistic.influences):
        coefficients[feature.colonne].append(float(coefficient))

    def build_row(name: str) -> ModelInput:
        center, scale = encoder.scaling.get(name, (0.0, 1.0))
        return ModelInput(
            colonne=name,
            kind=next(kind for kind, names in INPUTS_BY_TYPE.items() if name in names),
            categories=encoder.levels.get(name, []),
            default_value="" if defaults.get(name) is None else str(defaults[name]),
            fill_value=str(encoder.fills[name]),
            center=center,
            spread=scale,
            coefficients=coefficients[name],
        )

    intercept = ModelInput(
        INTERCEPT, INTERCEPT, [], "", "", 0.0, 1.0, [logistic.intercept]
    )
    return [*map(build_row, INPUTS), intercept]
