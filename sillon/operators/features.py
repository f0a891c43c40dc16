"""Feature encoding, using statistics computed from the training set only.

MLlib's transformers are close but not the same: ``Imputer`` does not interpolate its median,
``StandardScaler`` divides by n - 1, and ``OneHotEncoder`` drops the last level, not the first.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame, Row

from sillon.domain import (
    CATEGORICAL_COLUMNS,
    CONTINUOUS_COLUMNS,
    FLAG_COLUMNS,
    LABEL,
    NUMERIC_INPUTS,
)
from sillon.functions.sql import (
    inline_structs,
    columns,
    comma_join,
    literal,
    to_aliased_columns,
    named_struct,
)
from sillon.operators.joins import lookup_join
from sillon.operators.ordering import with_rank
from sillon.operators.quantiles import summarize_columns
from sillon.runtime import run_concurrently, precompute


class Feature(NamedTuple):
    """A column of the feature matrix: a numeric input, or the one-hot indicator for a ``category``."""

    name: str
    colonne: str
    category: str = ""


NUMERIC_FEATURES = (
    *(Feature(f"continuous__{name}", name) for name in CONTINUOUS_COLUMNS),
    *(Feature(f"binary__{name}", name) for name in FLAG_COLUMNS),
)
VALIDATED_LABEL = (
    f"if({LABEL} IN (0, 1), {LABEL}, raise_error('{LABEL} must be 0 or 1.')) AS {LABEL}"
)


class Encoder:
    """Imputes, scales and one-hot encodes inputs, using statistics computed lazily from ``train``.

    Category levels are kept in a lookup table, so any cardinality is supported. They are only
    collected for fitting, since a fitted model has a parameter per level anyway. ``copies`` names
    an optional frequency weight column in ``train``.
    """

    def __init__(self, train: DataFrame, copies: str | None = None) -> None:
        self._train, self._copies = train, copies

    def learn(self) -> "Encoder":
        """Eagerly compute the numeric and categorical statistics in parallel."""
        run_concurrently(
            self._train.sparkSession, lambda: self._numbers, lambda: self._categories
        )
        return self

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return self._numbers[LABEL].n_values if self._numbers else 0

    @property
    def n_good(self) -> int:
        """The number of training rows labelled as a good harvest."""
        return (
            round(self._numbers[LABEL].mean_value * self.n_rows) if self._numbers else 0
        )

    @cached_property
    def fills(self) -> Mapping[str, float | int | str]:
        """The imputation value for each input: the median if continuous, otherwise the mode."""
        self.learn()
        return {
            name: self._categories[name].commonest for name in CATEGORICAL_COLUMNS
        } | self._numeric_fills

    @cached_property
    def scaling(self) -> Mapping[str, tuple[float, float]]:
        """The mean and standard deviation of each continuous input after imputation."""
        return {
            name: _scaling_after_imputation(self._numbers.get(name), self.n_rows)
            for name in CONTINUOUS_COLUMNS
        }

    @cached_property
    def levels(self) -> Mapping[str, Sequence[str]]:
        """The levels of each categorical input, in code point order."""
        rows = sorted(self._frequencies.select("colonne", "category").collect())
        return {
            name: [row.category for row in rows if row.colonne == name] or [""]
            for name in CATEGORICAL_COLUMNS
        }

    @cached_property
    def features(self) -> list[Feature]:
        """The columns of the feature matrix: continuous inputs, flags, then one-hot indicators."""
        return [
            *NUMERIC_FEATURES,
            *(
                Feature(f"categorical__{name}_{level}", name, level)
                for name in CATEGORICAL_COLUMNS
                for level in self.levels[name][1:]
            ),
        ]

    @property
    def filled(self) -> dict[str, str]:
        """The SQL expression that imputes missing values, for each input."""
        return {
            name: f"coalesce({name}, {literal(fill_value)})"
            for name, fill_value in self.fills.items()
        }

    def impute(self, plots: DataFrame) -> DataFrame:
        """Impute missing values in every input column."""
        return plots.withColumns(columns(**self.filled))

    def array_maker(self) -> Callable[[pa.Table], dict[str, np.ndarray]]:
        """Return an executor-side function that converts training rows to imputed NumPy arrays.

        Categories are encoded as indices into ``levels``.
        """
        fill_values, levels = self.fills, self.levels

        def to_arrays(table: pa.Table) -> dict[str, np.ndarray]:
            arrays = {
                name: table[name].cast(pa.float64()).fill_null(fill_values[name])
                for name in NUMERIC_INPUTS
            }
            for name, categories in levels.items():
                indices = pc.index_in(
                    table[name], pa.array(categories, table[name].type)
                )
                arrays[name] = indices.fill_null(categories.index(fill_values[name]))
            return {name: values.to_numpy() for name, values in arrays.items()}

        return to_arrays

    def standardize(self, plots: DataFrame) -> DataFrame:
        """Impute the continuous inputs and convert them to z-scores."""
        imputed = {
            name: f"coalesce({name}, {literal(self._numeric_fills[name])})"
            for name in CONTINUOUS_COLUMNS
        }
        return plots.withColumns(
            columns(**{name: self._scaled(name, imputed[name]) for name in imputed})
        )

    def indicators(self, plots: DataFrame, key: str) -> DataFrame:
        """Return the active one-hot indicator, if any, for each plot and categorical input."""
        levels = [
            named_struct(
                level=_category_struct(name),
                n_indicators=literal(self._n_indicators(name)),
            )
            for name in CATEGORICAL_COLUMNS
        ]
        exploded = self.impute(plots).selectExpr(key, inline_structs(levels))
        return lookup_join(
            exploded, self._indicator_numbers, "level", "left"
        ).selectExpr(
            key, "level.colonne", "n_indicators", "indicator_no", "indicator AS feature"
        )

    def matrix(self, plots: DataFrame, key: str) -> DataFrame:
        """Return the feature matrix in long format, omitting indicators that are 0."""
        plots = self.impute(plots)
        offset = len(NUMERIC_FEATURES)
        entries = [
            named_struct(
                feature_no=literal(index),
                feature=literal(feature.name),
                tree_value=f"double({feature.colonne})",
                logistic_value=f"double({self._scaled(feature.colonne)})",
            )
            for index, feature in enumerate(NUMERIC_FEATURES)
        ]
        for name in CATEGORICAL_COLUMNS:
            with_level = plots.selectExpr("*", f"{_category_struct(name)} AS level")
            entry = named_struct(
                feature_no=f"{offset} + indicator_no",
                feature="indicator",
                tree_value="1D",
                logistic_value="1D",
            )
            indexed = lookup_join(with_level, self._indicator_numbers, "level", "left")
            plots = indexed.selectExpr(*plots.columns, f"{entry} AS _{name}")
            entries.append(f"_{name}")
            offset += self._n_indicators(name)
        return plots.selectExpr(key, inline_structs(entries)).filter(
            "feature_no IS NOT NULL"
        )

    def with_vector(self, plots: DataFrame, scaled: bool) -> DataFrame:
        """Add a sparse ``features`` vector for MLlib, preserving the existing columns."""
        numeric_exprs = {
            f"_{name}": (
                self._scaled(name, self.filled[name]) if scaled else self.filled[name]
            )
            for name in NUMERIC_INPUTS
        }
        tokens = comma_join(
            _one_hot_feature_name(literal(name), self.filled[name])
            for name in CATEGORICAL_COLUMNS
        )
        encoded = plots.withColumns(
            columns(**numeric_exprs, _tokens=f"array({tokens})")
        )
        input_cols = list(numeric_exprs)
        if vocabulary := [
            feature.name for feature in self.features[len(numeric_exprs) :]
        ]:
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "_tokens", "_indicators"
            )
            encoded = vectorizer.transform(encoded)
            input_cols.append("_indicators")
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(encoded)
        return assembled.select(*plots.columns, "features")

    def weighted_sum(self, weights: Sequence[float]) -> str:
        """Build a SQL expression for the dot product of the standardised features and ``weights``."""
        coefs = {
            (feature.colonne, feature.category): float(weight)
            for feature, weight in zip(self.features, weights)
        }
        terms = [
            f"{literal(coefs[name, ''])} * ({self._scaled(name, self.filled[name])})"
            for name in NUMERIC_INPUTS
        ]
        for name, levels in self.levels.items():
            level_coefs = [0.0, 0.0, *(coefs[name, level] for level in levels[1:])]
            terms.append(
                f"{literal(level_coefs)}[int(array_position({literal(levels)}, {self.filled[name]}))]"
            )
        return " + ".join(terms)

    def _scaled(self, name: str, value_expr: str | None = None) -> str:
        mean, stddev = self.scaling.get(name, (0.0, 1.0))
        return f"({value_expr or name} - {literal(mean)}) / {literal(stddev)}"

    def _n_indicators(self, name: str) -> int:
        return self._categories[name].n_levels - 1

    @cached_property
    def _numbers(self) -> Mapping[str, Row]:
        stats = summarize_columns(
            self._train, [*NUMERIC_INPUTS, LABEL], copies=self._copies
        )
        return {row.colonne: row for row in stats.collect()}

    @property
    def _numeric_fills(self) -> dict[str, float | int]:
        stats = self._numbers
        return {
            **{
                name: stats[name].q50 if name in stats else 0.0
                for name in CONTINUOUS_COLUMNS
            },
            **{
                name: int(name in stats and stats[name].mean_value > 0.5)
                for name in FLAG_COLUMNS
            },
        }

    @cached_property
    def _frequencies(self) -> DataFrame:
        rows = self._train.selectExpr(
            *CATEGORICAL_COLUMNS, f"{self._copies or 1} AS size"
        )
        unpivoted = rows.unpivot(
            ["size"], list(CATEGORICAL_COLUMNS), "colonne", "category"
        ).filter("category IS NOT NULL")
        return precompute(
            unpivoted.groupBy("colonne", "category").agg(
                *to_aliased_columns(count="sum(size)")
            )
        )

    @cached_property
    def _categories(self) -> Mapping[str, Row]:
        """The mode and cardinality of each categorical input. An all-null input has one empty-string level."""
        aggregations = to_aliased_columns(
            commonest="min_by(category, struct(-count, category))", n_levels="count(*)"
        )
        stats = {
            row.colonne: row
            for row in self._frequencies.groupBy("colonne").agg(*aggregations).collect()
        }
        return {
            name: stats.get(name, Row(commonest="", n_levels=1))
            for name in CATEGORICAL_COLUMNS
        }

    @cached_property
    def _indicator_numbers(self) -> DataFrame:
        """A lookup table from ``level`` to indicator index and name, excluding each input's first level."""
        buckets = [] if self._frequencies.isLocal() else ["left(category, 3)"]
        ranked = with_rank(self._frequencies, ["colonne"], buckets, "category").filter(
            "rank_no > 1"
        )
        indicator_cols = to_aliased_columns(
            level="struct(colonne, category)",
            indicator_no="int(rank_no - 2)",
            indicator=_one_hot_feature_name("colonne", "category"),
        )
        return precompute(ranked.select(*indicator_cols))


def _category_struct(name: str) -> str:
    return named_struct(colonne=literal(name), category=name)


def _one_hot_feature_name(name_expr: str, category_expr: str) -> str:
    return f"concat('categorical__', {name_expr}, '_', {category_expr})"


def _scaling_after_imputation(stats: Row | None, n_rows: int) -> tuple[float, float]:
    """Compute the mean and population standard deviation after median imputation, without a second pass."""
    if stats is None:
        return 0.0, 1.0
    null_fraction = 1 - stats.n_values / n_rows
    median_offset = stats.q50 - stats.mean_value
    variance = (
        stats.squared_deviations / n_rows
        + null_fraction * (1 - null_fraction) * median_offset**2
    )
    return stats.mean_value + null_fraction * median_offset, math.sqrt(variance) or 1.0
