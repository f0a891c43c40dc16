"""Grow decision trees level by level, with one aggregation over all training rows per level.

1. Each numeric input is discretized into approximately equal-frequency bins using its value counts.
2. Rows are materialized once as encoded blocks, about 15 bytes per row regardless of the number of categories.
3. At each level, every task builds a partial histogram for the smaller node of each new sibling pair.
   These are shuffled by tree and parent and summed. The other sibling's histogram is derived by subtraction
   from the parent's, stored in the previous level's table. Only the best split of each node is collected.
4. Deep levels have many small nodes. Their rows are shuffled by node once, and each group
   grows its subtree locally. Nodes with too many rows for that continue as in step 3.

No state is stored per (row, tree) pair, so a larger forest takes more time but no more memory or storage per row.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import batched, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame

from sillon.domain import CATEGORICAL_COLUMNS, INPUTS, LABEL, NUMERIC_INPUTS, SEED
from sillon.functions.numbers import magnitude_bucket, safe_divide
from sillon.functions.sql import literal, to_aliased_columns
from sillon.operators import node_histograms, split_counts
from sillon.operators.features import Encoder
from sillon.operators.node_histograms import (
    HistogramCounter,
    deflate,
    decompress_counts,
    nodes_to_count,
)
from sillon.operators.packed_rows import COPIES_COLUMN, PackedRows
from sillon.operators.quantiles import long_values
from sillon.operators.split_counts import (
    NODE_DTYPE,
    OPEN,
    SET_ASIDE,
    Block,
    SplitSearch,
    get_trees_in_state,
    replace_nodes,
)
from sillon.runtime import (
    materialize_columnar,
    coalesce_small_partitions,
    materialize,
    num_compute_partitions,
    num_partitions_for_rows,
)

# Pickle these helper modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(node_histograms)
cloudpickle.register_pickle_by_value(split_counts)

# Values that share this many leading bits always fall in the same bin.
VALUE_BITS = 16
BLOCK_ROWS = 20_000
BLOCKS_PER_BATCH = 32
# Minimum number of rows that justifies a separate task in each pass.
MIN_TASK_ROWS = 12_000
COUNTS_PER_GROUP = 32_768
# Minimum depth and maximum row count for growing a node's subtree in one group. Neither affects results.
BRANCH_DEPTH = 10
BRANCH_ROWS = 500_000
NODES_PER_BATCH = 512

_BLOCK_SCHEMA = "codes BINARY, tickets BINARY"
_NODE_SCHEMA = ", ".join(f"{field} LONG" for field in NODE_DTYPE.names)
_LEVEL_SCHEMA = pa.schema(
    [*((field, pa.int64()) for field in NODE_DTYPE.names), ("counts", pa.binary())]
)


class BinnedRows:
    """Training rows with each numeric input discretized into at most ``max_bins`` bins, reusable across trees.

    Bin thresholds are computed from ``counted``, the ``value_counts`` of the same rows.
    """

    def __init__(
        self, train: PackedRows, encoder: Encoder, counted: DataFrame, max_bins: int
    ) -> None:
        self._spark = counted.sparkSession
        self._features = encoder.features
        thresholds = _thresholds(counted, max_bins)
        widths = {name: len(edges) + 1 for name, edges in thresholds.items()}
        widths |= {name: len(encoder.levels[name]) for name in CATEGORICAL_COLUMNS}
        codes = {
            (name, level): code
            for name in CATEGORICAL_COLUMNS
            for code, level in enumerate(encoder.levels[name])
        }
        candidate_splits = []
        for feature_no, (_, name, category) in enumerate(self._features):
            if name in CATEGORICAL_COLUMNS:
                bin_ranges = [(codes[name, category], codes[name, category] + 1, 0.5)]
            else:
                bin_ranges = [
                    (low, widths[name], threshold)
                    for low, threshold in enumerate(thresholds[name], 1)
                ]
            candidate_splits += [
                (feature_no, INPUTS.index(name), *bin_range) for bin_range in bin_ranges
            ]
        *self._tests, self._thresholds = np.array(candidate_splits).reshape(-1, 5).T
        self._widths = np.array([widths[name] for name in INPUTS])
        code_dtype = np.min_scalar_type(2 * max(widths.values()) - 1).name
        blocks_df = materialize(_pack_blocks(train, encoder, thresholds, code_dtype))
        self._blocks = coalesce_small_partitions(
            blocks_df, encoder.n_rows, MIN_TASK_ROWS
        )

        def unpack(
            batches: Iterable[pa.RecordBatch], blocks_per_batch: int = BLOCKS_PER_BATCH
        ) -> Iterator[Block]:
            packed_blocks = chain.from_iterable(
                batch.select(Block._fields).to_pylist() for batch in batches
            )
            for parts in batched(packed_blocks, blocks_per_batch):
                codes = [
                    np.frombuffer(part["codes"], code_dtype).reshape(len(INPUTS), -1)
                    for part in parts
                ]
                yield Block(
                    np.hstack(codes),
                    np.frombuffer(
                        b"".join(part["tickets"] for part in parts), np.uint32
                    ),
                )

        self._unpack = unpack

    def grow(
        self, tree_numbers: range, depth: int, n_tried: int, bootstrap: bool
    ) -> DataFrame:
        """Grow the given trees, sampling ``n_tried`` random features per split, and return their node table."""
        split_arrays = (array.astype(np.intp) for array in self._tests)
        search = SplitSearch(
            self._widths,
            *split_arrays,
            len(self._features),
            n_tried,
            depth,
            bootstrap,
            SEED,
        )
        nodes = np.array(
            [(tree_no, 1, OPEN, 0, 0) for tree_no in tree_numbers], NODE_DTYPE
        )
        level_df = None
        while (nodes["test"] == OPEN).any():
            with self._shipped(nodes) as nodes_bc:
                level_df = materialize(self._next_level(search, nodes_bc, level_df))
            nodes = replace_nodes(
                nodes, OPEN, _collect_nodes(level_df.select(*NODE_DTYPE.names))
            )
            can_grow_locally = (nodes["node"] >= 2**BRANCH_DEPTH) & (
                nodes["n_samples"] <= BRANCH_ROWS
            )
            nodes["test"][can_grow_locally & (nodes["test"] == OPEN)] = SET_ASIDE
        if (nodes["test"] == SET_ASIDE).any():
            with self._shipped(nodes) as nodes_bc:
                nodes = replace_nodes(
                    nodes, SET_ASIDE, _collect_nodes(self._branches(search, nodes_bc))
                )
        return self._node_table(nodes, search)

    @contextmanager
    def _shipped(self, nodes: np.ndarray) -> Iterator[Broadcast]:
        nodes_bc = self._spark.sparkContext.broadcast(nodes)
        try:
            yield nodes_bc
        finally:
            nodes_bc.destroy()

    def _next_level(
        self,
        search: SplitSearch,
        nodes_bc: Broadcast,
        previous_level_df: DataFrame | None,
    ) -> DataFrame:
        """Find the best split of each open node over all rows, and return those nodes with their children.

        A node with an open child stores its histogram in ``counts``. The ``family`` key groups consecutive parents.
        A root's sample count is derived from its histogram, which saves a pass over the rows.
        """
        unpack = self._unpack
        shape = (2, int(search.widths.sum()))
        parents_per_family = COUNTS_PER_GROUP // (2 * shape[1]) + 1

        def build_histograms(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in unpack(batches):
                counter = HistogramCounter(search, block)
                for tree in get_trees_in_state(nodes_bc.value, OPEN):
                    counted_nodes = nodes_to_count(tree)
                    families, offsets = np.unique(
                        counted_nodes // 2 // parents_per_family, return_index=True
                    )
                    compressed_counts = list(
                        map(
                            deflate,
                            np.split(counter.count(tree, counted_nodes), offsets[1:]),
                        )
                    )
                    fields = [
                        tree["tree_no"][: len(compressed_counts)],
                        families,
                        compressed_counts,
                    ]
                    yield pa.record_batch(fields, ["tree_no", "family", "counts"])

        def choose_splits(group: pa.Table) -> pa.Table:
            tree_no = group["tree_no"][0].as_py()
            family = group["family"][0].as_py()
            tree = nodes_bc.value[
                slice(
                    *(
                        bisect_left(nodes_bc.value["tree_no"], bound)
                        for bound in (tree_no, tree_no + 1)
                    )
                )
            ]
            open_nodes = tree[
                (tree["test"] == OPEN)
                & (tree["node"] // 2 // parents_per_family == family)
            ]
            if not len(open_nodes):
                return _LEVEL_SCHEMA.empty_table()
            counted_nodes = [
                node
                for node in nodes_to_count(tree).tolist()
                if node // 2 // parents_per_family == family
            ]
            totals = np.zeros((len(counted_nodes), *shape), np.int64)
            parent_counts = {}
            for parent, counts in zip(group["node"].to_pylist(), group["counts"]):
                if parent:
                    parent_counts[parent] = decompress_counts(counts.as_py(), *shape)
                else:
                    totals += decompress_counts(counts.as_py(), *totals.shape)
            counts_by_node = dict(zip(counted_nodes, totals))
            counts_by_node |= {
                node ^ 1: parent_counts[node // 2] - counts_by_node[node]
                for node in counted_nodes
                if node > 1
            }
            histograms = np.array(
                [counts_by_node[node] for node in open_nodes["node"].tolist()]
            )
            if counted_nodes == [1]:
                n_bad, n_good = counts_by_node[1][:, : search.widths[0]].sum(axis=1)
                open_nodes = search.opened(
                    np.array([(tree_no, 1, OPEN, n_bad + n_good, n_good)], NODE_DTYPE)
                )
            new_nodes = open_nodes
            if open_nodes["test"][0] == OPEN:
                new_nodes = search.split(
                    open_nodes, search.count_from(open_nodes, histograms)
                )
            saved_counts = {
                parent: deflate(counts_by_node[parent])
                for parent in set(new_nodes["node"][new_nodes["test"] == OPEN] // 2)
            }
            fields = [
                *(new_nodes[field] for field in NODE_DTYPE.names),
                list(map(saved_counts.get, new_nodes["node"].tolist())),
            ]
            return pa.table(fields, schema=_LEVEL_SCHEMA)

        counts_df = self._blocks.mapInArrow(
            build_histograms, "tree_no LONG, family LONG, counts BINARY"
        )
        counts_df = counts_df.selectExpr("*", "bigint(NULL) AS node")
        if previous_level_df:
            parents_df = previous_level_df.where("counts IS NOT NULL")
            counts_df = counts_df.union(
                parents_df.selectExpr(
                    "tree_no", f"node DIV {parents_per_family}", "counts", "node"
                )
            )
        return counts_df.groupBy("tree_no", "family").applyInArrow(
            choose_splits, f"{_NODE_SCHEMA}, counts BINARY"
        )

    def _branches(self, search: SplitSearch, nodes_bc: Broadcast) -> DataFrame:
        """Grow the subtree of each deferred (``SET_ASIDE``) node, and return those nodes with their descendants."""
        unpack = self._unpack

        def route_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in unpack(batches):
                for tree in get_trees_in_state(nodes_bc.value, SET_ASIDE):
                    if rows_by_node := dict(
                        search.route(
                            tree,
                            SET_ASIDE,
                            block,
                            search.draw(tree["tree_no"][0], block),
                        )
                    ):
                        subtree_roots = tree[tree["test"] == SET_ASIDE][
                            list(rows_by_node)
                        ]
                        fields = [subtree_roots[field] for field in NODE_DTYPE.names]
                        fields += [
                            [
                                array.take(rows, -1).tobytes()
                                for rows in rows_by_node.values()
                            ]
                            for array in block
                        ]
                        yield pa.record_batch(
                            fields, [*NODE_DTYPE.names, *Block._fields]
                        )

        def grow_subtree(group: pa.Table) -> pa.Table:
            (block,) = unpack(group.to_batches(), len(group))
            subtree = np.array(
                [tuple(group[field][0].as_py() for field in NODE_DTYPE.names)],
                NODE_DTYPE,
            )
            while len(pending := np.flatnonzero(subtree["test"] <= OPEN)):
                subtree["test"][pending] = np.where(
                    np.arange(len(pending)) < NODES_PER_BATCH, OPEN, SET_ASIDE
                )
                _, counts = search.count(subtree, block)
                subtree = replace_nodes(
                    subtree,
                    OPEN,
                    search.split(subtree[pending[:NODES_PER_BATCH]], counts),
                )
            return pa.table({field: subtree[field] for field in NODE_DTYPE.names})

        routed_df = self._blocks.mapInArrow(
            route_rows, f"{_NODE_SCHEMA}, {_BLOCK_SCHEMA}"
        )
        n_rows = int(
            nodes_bc.value["n_samples"][nodes_bc.value["test"] == SET_ASIDE].sum()
        )
        n_partitions = max(
            num_compute_partitions(self._spark),
            num_partitions_for_rows(self._spark, n_rows),
        )
        groups = routed_df.repartition(n_partitions, "tree_no", "node").groupBy(
            "tree_no", "node"
        )
        return groups.applyInArrow(grow_subtree, _NODE_SCHEMA)

    def _node_table(self, nodes: np.ndarray, search: SplitSearch) -> DataFrame:
        split_indices = pa.array(nodes["test"], mask=nodes["test"] < 0)
        fields = {field: nodes[field] for field in NODE_DTYPE.names}
        fields |= {
            "feature_no": pc.take(search.feature, split_indices),
            "threshold": pc.take(self._thresholds, split_indices),
        }
        names, inputs, categories = map(literal, zip(*self._features))
        return materialize_columnar(
            self._spark.createDataFrame(pa.table(fields)), "grove"
        ).selectExpr(
            "int(tree_no) AS tree_no",
            "translate(substr(bin(node), 2), '01', 'LR') AS node_path",
            "test < 0 AS is_leaf",
            f"get({names}, int(feature_no)) AS feature",
            f"coalesce(get({inputs}, int(feature_no)), '') AS colonne",
            f"coalesce(get({categories}, int(feature_no)), '') AS category",
            "threshold",
            "n_samples",
            "n_good",
            f"{safe_divide('n_good', 'n_samples')} AS p_good",
        )


def value_counts(imputed_df: DataFrame) -> DataFrame:
    """Build a fine-grained histogram per numeric input from imputed, count-weighted rows, reusable for any bin count."""
    values_df = long_values(imputed_df, NUMERIC_INPUTS, [COPIES_COLUMN])
    buckets = values_df.groupBy(
        "colonne", *to_aliased_columns(bucket=magnitude_bucket("value", VALUE_BITS))
    )
    return materialize(
        buckets.agg(
            *to_aliased_columns(
                low="min(value)", high="max(value)", size=f"sum({COPIES_COLUMN})"
            )
        )
    )


def _collect_nodes(nodes_df: DataFrame) -> np.ndarray:
    return np.array(
        np.rec.fromarrays(
            [field.to_numpy() for field in nodes_df.toArrow().columns], NODE_DTYPE
        ),
        NODE_DTYPE,
    )


def _thresholds(histograms_df: DataFrame, max_bins: int) -> dict[str, list[float]]:
    """Return the midpoint thresholds that divide each numeric input into approximately equal-frequency bins."""

    def compute_bin_edges(histogram: pd.DataFrame) -> pd.DataFrame:
        low, high, size = (
            histogram.sort_values("low")[["low", "high", "size"]].to_numpy().T
        )
        cumulative, edges = size.cumsum(), []
        target = stride = cumulative[-1] / max_bins
        for i in range(1, len(cumulative)):
            if len(cumulative) <= max_bins or abs(cumulative[i - 1] - target) < abs(
                cumulative[i] - target
            ):
                edges.append((high[i - 1] + low[i]) / 2)
                target += stride
        return pd.DataFrame(
            {"colonne": [histogram["colonne"].iloc[0]], "cuts": [edges]}
        )

    return dict(
        histograms_df.groupBy("colonne")
        .applyInPandas(compute_bin_edges, "colonne STRING, cuts ARRAY<DOUBLE>")
        .collect()
    )


def _pack_blocks(
    train: PackedRows,
    encoder: Encoder,
    thresholds: Mapping[str, Sequence[float]],
    code_dtype: str,
) -> DataFrame:
    """Encode the training rows as a DataFrame of serialized ``Block``s."""
    to_arrays = encoder.array_maker()

    def encode(rows: pa.Table) -> pa.RecordBatch:
        inputs = to_arrays(rows)
        codes = np.empty((len(INPUTS), len(rows)), code_dtype)
        for i, name in enumerate(INPUTS):
            codes[i] = (
                inputs[name]
                if name in CATEGORICAL_COLUMNS
                else np.searchsorted(thresholds[name], inputs[name])
            )
        labels = rows[LABEL].to_numpy().astype(code_dtype)
        block = Block(2 * codes + labels, rows["ticket"].to_numpy().astype(np.uint32))
        return pa.record_batch(
            [[array.tobytes()] for array in block], list(Block._fields)
        )

    return train.map(encode, _BLOCK_SCHEMA, BLOCK_ROWS)
