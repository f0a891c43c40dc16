"""Deduplicate plots so that each distinct set of inputs is looked up only once.

Forms submitted unchanged, files missing most columns and no-op variants all produce many rows
with identical inputs. The history lookup returns the same result for each of them.
"""

from pyspark.sql import DataFrame

from sillon.domain import DEFAULT_ROLES, Roles
from sillon.functions.scopes import PROVINCE_CROP
from sillon.functions.sql import comma_join, to_aliased_columns
from sillon.operators.joins import salted_join
from sillon.runtime import materialize


def has_all_numeric_inputs(roles: Roles) -> str:
    """Build a predicate that checks that all compared numeric and binary inputs are non-null."""
    return (
        "("
        + " AND ".join(["true", *(f"{name} IS NOT NULL" for name in roles.numeric)])
        + ")"
    )


class DistinctPlots:
    """The deduplicated inputs of a table as ``rows``, each identified by a ``plot`` key.

    A plot missing a numeric input has no exact matches or distances, so it is keyed by scope alone.
    """

    def __init__(self, plots: DataFrame, roles: Roles = DEFAULT_ROLES) -> None:
        is_complete = has_all_numeric_inputs(roles)
        masked_inputs = {
            name: f"if({is_complete}, {name}, NULL)"
            for name in roles.inputs
            if name not in PROVINCE_CROP
        }
        key = f"if({is_complete}, {_fingerprint((*PROVINCE_CROP, *masked_inputs))}, {_fingerprint(PROVINCE_CROP)})"
        self._keyed = plots.selectExpr("*", f"{key} AS plot")
        self.rows = materialize(
            self._keyed.groupBy(
                "plot", *PROVINCE_CROP, *to_aliased_columns(**masked_inputs)
            ).count()
        )

    def attach(self, results: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row of the original table to the results for its ``plot``."""
        return salted_join(
            self._keyed, results, "plot", how, key_counts=self.rows
        ).drop("plot")


def _fingerprint(column_names: tuple[str, ...]) -> str:
    """Build a 128-bit hash expression. Spark's hashes skip nulls, so null indicators are hashed as well."""
    values = comma_join(f"isnull({name}), {name}" for name in column_names)
    hashes = comma_join(
        f"lpad(hex(xxhash64({seed}, {values})), 16, '0')" for seed in (1, 2)
    )
    return f"unhex(concat({hashes}))"
