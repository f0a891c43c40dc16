"""Score plots with a decision tree or forest of any size, stored as a node table."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from sillon.functions.sql import comma_join, literal
from sillon.operators import tree_walk

# Pickle this helper module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(tree_walk)

MAX_NODES_PER_BATCH = 1_000_000
# A single tree with at most this many nodes compiles efficiently as nested SQL conditions.
MAX_SQL_NODES = 63


class StoredTrees:
    """A model's trees, collected and broadcast in size-limited batches whose scores are summed."""

    def __init__(self, nodes_df: DataFrame) -> None:
        self._groves, self._small_tree = [], {}
        for batch in _iter_tree_batches(nodes_df):
            trees = tree_walk.Trees.from_nodes(batch)
            # Broadcast a plain tuple, since a broadcast cannot include a class definition.
            self._groves.append(
                nodes_df.sparkSession.sparkContext.broadcast(tuple(trees))
            )
            is_small_tree = (
                len(self._groves) == trees.n_trees == 1 and len(batch) <= MAX_SQL_NODES
            )
            self._small_tree = (
                {node["node_path"]: node for node in batch.to_pylist()}
                if is_small_tree
                else {}
            )
        if not self._groves:
            raise LookupError("The model has no nodes.")

    def probability(self, inputs: Mapping[str, str], condition: str = "true") -> Column:
        """Return the mean probability over all trees for rows matching ``condition``, and null for other rows."""
        if self._small_tree:
            return expr(f"if({condition}, {self._as_sql(inputs)}, NULL)")
        return self.means(inputs, [(None, None)], condition)["cut0"]

    def means(
        self,
        inputs: Mapping[str, str],
        cuts: Sequence[tree_walk.Cut],
        condition: str = "true",
    ) -> Column:
        """Return a struct of mean probabilities ``cut0``, ``cut1``, ..., one per (tree count, depth) limit."""
        input_names = list(inputs)
        broadcasts = self._groves
        fields = [f"cut{i}" for i in range(len(cuts))]

        @arrow_udf(comma_join(f"{field} DOUBLE" for field in fields))
        def score_batch(selected: pa.Array, *values: pa.Array) -> pa.Array:
            plots = {
                name: column.filter(selected)
                for name, column in zip(input_names, values)
            }
            row_mask = selected.to_numpy(zero_copy_only=False)
            sums, trees_seen = np.zeros((len(cuts), len(row_mask))), 0
            for trees in (
                tree_walk.Trees(*broadcast.value) for broadcast in broadcasts
            ):
                remaining_cuts = [
                    (max_trees and max(max_trees - trees_seen, 0), depth)
                    for max_trees, depth in cuts
                ]
                sums[:, row_mask] += trees.sums(plots, remaining_cuts)
                trees_seen += trees.n_trees
            means = [
                total / min(max_trees or trees_seen, trees_seen)
                for total, (max_trees, _) in zip(sums, cuts)
            ]
            return pa.StructArray.from_arrays(
                [pa.array(mean, mask=~row_mask) for mean in means], fields
            )

        return score_batch(*map(expr, [condition, *inputs.values()]))

    def _as_sql(self, inputs: Mapping[str, str], path: str = "") -> str:
        node = self._small_tree[path]
        if node["is_leaf"]:
            return literal(node["p_good"])
        comparison = (
            f"= {literal(node['category'])}"
            if node["category"]
            else f"> {literal(node['threshold'])}"
        )
        branches = comma_join(
            self._as_sql(inputs, path + direction) for direction in "RL"
        )
        return f"if({inputs[node['colonne']]} {comparison}, {branches})"


def _iter_tree_batches(nodes_df: DataFrame) -> Iterator[pa.Table]:
    """Yield batches of whole trees in order, bisecting until each fits the node limit or is a single tree."""
    head = nodes_df.limit(MAX_NODES_PER_BATCH + 1).toArrow()
    if len(head) > MAX_NODES_PER_BATCH:
        first, last = nodes_df.selectExpr("min(tree_no)", "max(tree_no)").first()
        if first < last:
            yield from _iter_tree_batches(
                nodes_df.filter(f"tree_no <= {(first + last) // 2}")
            )
            yield from _iter_tree_batches(
                nodes_df.filter(f"tree_no > {(first + last) // 2}")
            )
        else:
            yield nodes_df.toArrow()
    elif len(head):
        yield head
