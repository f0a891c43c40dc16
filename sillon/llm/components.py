"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, explode, greatest, least

from sillon.llm.scratch import stored
from sillon.operators.joins import salted_join

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the ``(a, b)`` edge list with its ``component``, identified by its smallest node.

    Each task contracts a bounded partition of the edges. Nodes that appear in multiple partitions
    link the local components, producing a much smaller graph that is solved recursively.
    """
    edges = stored(
        edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b")), "edges"
    )
    num_partitions = edges.count() // edges_per_task + 1
    if num_partitions == 1:
        return stored(
            edges.coalesce(1).mapInArrow(_contract_edges, "node LONG, component LONG"),
            "components",
        )

    contracted = edges.repartitionByRange(num_partitions, "a", "b").mapInArrow(
        _contract_edges, "node LONG, root LONG"
    )
    nodes = contracted.groupBy("node").agg(
        F.min("root").alias("a"), collect_set("root").alias("roots")
    )
    nodes = stored(nodes, "nodes")
    root_edges = (
        nodes.select("a", explode("roots").alias("b")).filter("a != b").distinct()
    )
    root_components = connected_components(
        root_edges, edges_per_task
    ).withColumnRenamed("node", "a")
    joined = salted_join(nodes.select("node", "a"), root_components, "a", "left")
    return stored(
        joined.select("node", coalesce("component", "a").alias("component")),
        "components",
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: repeatedly link each root to its smallest neighbour, then compress paths."""
    endpoints = np.concatenate(
        [np.empty((2, 0), np.int64), *(batch.columns for batch in batches)], axis=1
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch([nodes, nodes[root]], ["node", "root"])
