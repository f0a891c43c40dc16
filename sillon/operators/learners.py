"""Training for the decision tree, random forest and logistic regression models.

Logistic regression uses ``logistic_fit``, falling back to MLlib if there are too many features. Trees
use ``tree_growth``, because MLlib would cache one value per row and indicator and two per row and
tree, about a hundred times the size of the survey data.
"""

import math
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from sillon.domain import FOREST, INPUTS, LABEL, LOGISTIC, TREE
from sillon.functions.sql import literal, to_aliased_columns
from sillon.operators import logistic_fit
from sillon.operators.evaluation import predicted_good
from sillon.operators.features import VALIDATED_LABEL, Encoder
from sillon.operators.packed_rows import COPIES_COLUMN, PackedRows
from sillon.operators.splitting import stratified_split
from sillon.operators.stored_trees import StoredTrees
from sillon.operators.tree_growth import BinnedRows, value_counts
from sillon.runtime import run_concurrently, coalesce_small_partitions, repartition_scan

# Training a forest in batches limits the number of nodes sent to tasks at once, and lets one batch
# use the executors while another plans its next level.
TREES_PER_BATCH = 100
MAX_CONCURRENT_BATCHES = 2

LOGISTIC_ITERATIONS = 1000
LOGISTIC_TOLERANCE = 1e-10

# Minimum number of rows that justifies a separate task in each pass over the data.
LOGISTIC_ROWS_PER_TASK = 60_000


@dataclass(frozen=True)
class TrainingSettings:
    """Model hyperparameters and the values for the tree depth and forest size sweeps.

    Bins are the candidate split thresholds per continuous feature. The maximum supported depth is 30.
    """

    tree_depth: int = 4
    tree_bins: int = 256
    forest_trees: int = 100
    forest_depth: int = 10
    forest_bins: int = 32
    swept_depths: Sequence[int] = range(1, 21)
    swept_forests: Sequence[int] = (10, 25, 50, 75, 100, 150, 200, 300, 400, 500)


class HoldOut:
    """Labelled rows with a train/test ``split`` column, and the encoder fitted on the training set.

    If the training set is provided as ``packed``, fitting never reads ``rows``.
    """

    def __init__(self, rows: DataFrame, packed: PackedRows | None = None) -> None:
        self.rows, self._packed = rows, packed
        self._tree_examples: dict[int, BinnedRows] = {}
        self._lock = threading.Lock()
        self._packing = threading.Lock()
        self.encoder = (
            Encoder(self._tally, COPIES_COLUMN)
            if packed
            else Encoder(self.side("train"))
        )

    @classmethod
    def for_training(cls, harvests: DataFrame) -> "HoldOut":
        """Split the observations and pack the training set. The split is derived from row ids, so it is not stored."""
        rows = stratified_split(harvests)
        holdout = cls(
            repartition_scan(rows, "row_id"), pack_examples(rows, "split = 'train'")
        )
        holdout.encoder.learn()
        return holdout

    @property
    def packed(self) -> PackedRows:
        """The training rows, packed once and shared by all models."""
        with self._packing:
            self._packed = self._packed or pack_examples(self.rows, "split = 'train'")
        return self._packed

    def side(self, split: str) -> DataFrame:
        """Return the rows of the 'train' or 'test' split."""
        return self.rows.filter(f"split = '{split}'")

    def tree_examples(self, n_bins: int) -> BinnedRows:
        """Return the binned training rows, cached per bin count and shared by all trees."""
        self._require_rows()
        with self._lock:
            if n_bins not in self._tree_examples:
                self._tree_examples[n_bins] = BinnedRows(
                    self.packed, self.encoder, self._value_counts, n_bins
                )
        return self._tree_examples[n_bins]

    def logistic_examples(self) -> DataFrame:
        """Return the training rows with standardised features."""
        self._require_rows()
        encoded = self.encoder.with_vector(self.side("train"), scaled=True)
        examples = encoded.selectExpr("features", f"double({LABEL}) AS label")
        return coalesce_small_partitions(
            examples, self.encoder.n_rows, LOGISTIC_ROWS_PER_TASK
        )

    @cached_property
    def _tally(self) -> DataFrame:
        return self.packed.tally([*INPUTS, LABEL])

    @cached_property
    def _value_counts(self) -> DataFrame:
        return value_counts(self.encoder.impute(self._tally))

    def _require_rows(self) -> None:
        if not self.encoder.n_rows:
            raise ValueError("There are no labelled observations to train on.")


@dataclass(frozen=True)
class FittedTrees:
    """A fitted decision tree or random forest.

    ``groves`` holds one node table per training batch, and ``sizes`` the number of trees in each.
    """

    encoder: Encoder
    groves: Sequence[DataFrame]
    sizes: Sequence[int]

    @property
    def nodes(self) -> DataFrame:
        """The nodes of all trees."""
        return reduce(DataFrame.union, self.groves).filter(
            f"tree_no < {sum(self.sizes)}"
        )

    @cached_property
    def influences(self) -> np.ndarray:
        """Feature importances: each feature's share of a tree's impurity decrease, averaged over the trees."""
        impurity = "n_good * (1 - p_good)"
        parents = self.nodes.filter("NOT is_leaf").selectExpr(
            "tree_no", "node_path", "feature", f"{impurity} AS fall"
        )
        children = self.nodes.filter("node_path <> ''").selectExpr(
            "tree_no", "left(node_path, length(node_path) - 1)", "NULL", f"-{impurity}"
        )
        splits = parents.union(children).groupBy("tree_no", "node_path")
        normalized_gains = splits.agg(
            *to_aliased_columns(feature="max(feature)", fall="greatest(sum(fall), 0D)")
        ).selectExpr(
            "feature",
            "try_divide(fall, sum(fall) OVER (PARTITION BY tree_no)) AS share",
        )
        totals = dict(normalized_gains.groupBy("feature").sum("share").collect())
        importances = np.array(
            [totals.get(feature.name) or 0.0 for feature in self.encoder.features]
        )
        return importances / (importances.sum() or 1)

    def first(self, n_trees: int) -> "FittedTrees":
        """Return a forest containing only the first ``n_trees`` trees."""
        sizes = [
            int(size)
            for size in np.diff(np.minimum(np.cumsum([0, *self.sizes]), n_trees))
            if size
        ]
        return replace(self, groves=self.groves[: len(sizes)], sizes=sizes)

    def with_probability(self, plots: DataFrame, name: str) -> DataFrame:
        """Add each plot's probability of a good harvest, averaged over the leaves it reaches."""
        return plots.withColumn(
            name, StoredTrees(self.nodes).probability(self.encoder.filled)
        )


@dataclass(frozen=True)
class FittedLogistic:
    """A fitted logistic regression. ``influences`` holds the coefficients of the standardised features.

    ``model`` is only set when it was fitted with MLlib.
    """

    encoder: Encoder
    intercept: float
    influences: np.ndarray
    model: LogisticRegressionModel | None = None

    def with_probability(self, plots: DataFrame, name: str) -> DataFrame:
        """Add each plot's probability of a good harvest."""
        if self.model is None:
            log_odds = f"{literal(self.intercept)} + {self.encoder.weighted_sum(self.influences)}"
            return plots.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS `{name}`")
        scored = self.model.transform(self.encoder.with_vector(plots, scaled=True))
        return scored.select(*plots.columns, vector_to_array("_classes")[1].alias(name))


FittedModel = FittedTrees | FittedLogistic


def pack_examples(
    rows: DataFrame, wanted: str = "true", extra_cols: Sequence[str] = ()
) -> PackedRows:
    """Pack the training columns of rows matching the ``wanted`` predicate.

    ``ticket`` is a hash of the row id that seeds the row's bootstrap sampling.
    """
    bootstrap_seed = f"xxhash64(row_id) & {2**32 - 1} AS ticket"
    return PackedRows.store(
        rows.filter(wanted).selectExpr(
            *INPUTS, VALIDATED_LABEL, bootstrap_seed, *extra_cols
        ),
        rows.count(),
    )


def fit_tree(holdout: HoldOut, depth: int, n_bins: int) -> FittedTrees:
    """Fit a greedy decision tree on all training rows and all features."""
    tree = holdout.tree_examples(n_bins).grow(
        range(1), depth, len(holdout.encoder.features), bootstrap=False
    )
    return FittedTrees(holdout.encoder, [tree], [1])


def fit_forest(
    holdout: HoldOut, sizes: Sequence[int], settings: TrainingSettings
) -> FittedTrees:
    """Fit a random forest of ``max(sizes)`` bootstrapped trees; each smaller forest is a prefix of it."""
    examples = holdout.tree_examples(settings.forest_bins)
    max_features = math.isqrt(len(holdout.encoder.features))
    batches = [
        range(max(sizes))[start : start + TREES_PER_BATCH]
        for start in range(0, max(sizes), TREES_PER_BATCH)
    ]
    fit_fns = [
        partial(
            examples.grow, tree_ids, settings.forest_depth, max_features, bootstrap=True
        )
        for tree_ids in batches
    ]
    node_tables = run_concurrently(
        holdout.rows.sparkSession, *fit_fns, at_once=MAX_CONCURRENT_BATCHES
    )
    return FittedTrees(holdout.encoder, node_tables, list(map(len, batches)))


def fit_logistic(holdout: HoldOut) -> FittedLogistic:
    """Fit an L2-regularised logistic regression with an unpenalised intercept.

    The objective is the summed log loss plus half the sum of squared coefficients.
    """
    n_rows = holdout.encoder.n_rows
    if not 0 < holdout.encoder.n_good < n_rows:
        raise ValueError(
            "The logistic model needs both good and bad harvests among the train rows."
        )
    if len(holdout.encoder.features) <= logistic_fit.MAX_FEATURES:
        blocks = logistic_fit.pack_example_blocks(holdout.packed, holdout.encoder)
        blocks = coalesce_small_partitions(blocks, n_rows, LOGISTIC_ROWS_PER_TASK)
        weights = logistic_fit.fit_newton(
            blocks, holdout.encoder, LOGISTIC_ITERATIONS, LOGISTIC_TOLERANCE
        )
        return FittedLogistic(holdout.encoder, float(weights[0]), weights[1:])
    estimator = LogisticRegression(
        regParam=1 / n_rows,
        standardization=False,
        maxIter=LOGISTIC_ITERATIONS,
        tol=LOGISTIC_TOLERANCE,
        probabilityCol="_classes",
        predictionCol="_class",
    )
    model = estimator.fit(holdout.logistic_examples())
    return FittedLogistic(
        holdout.encoder, model.intercept, model.coefficients.toArray(), model
    )


def fit_models(
    holdout: HoldOut, model_keys: Sequence[str], settings: TrainingSettings
) -> Mapping[str, FittedModel]:
    """Fit the models in ``model_keys`` concurrently."""
    fit_fns = {
        TREE: lambda: fit_tree(holdout, settings.tree_depth, settings.tree_bins),
        FOREST: lambda: fit_forest(holdout, [settings.forest_trees], settings),
        LOGISTIC: lambda: fit_logistic(holdout),
    }
    return dict(
        zip(
            model_keys,
            run_concurrently(holdout.rows.sparkSession, *map(fit_fns.get, model_keys)),
        )
    )


def predict(holdout: HoldOut, model: FittedModel) -> DataFrame:
    """Return the probability and predicted class for every training and test row."""
    return model.with_probability(holdout.rows, "probability").selectExpr(
        "row_id",
        "split",
        LABEL,
        "probability",
        f"int({predicted_good('probability')}) AS predicted",
    )
