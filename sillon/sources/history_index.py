"""Persist history with its search index, so a job reads only the partitions relevant to its plots."""

import json
from dataclasses import asdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sillon.domain import Roles
from sillon.operators.anchoring import History, IndexedHistory
from sillon.operators.cells import CellSizes, Subdivision
from sillon.operators.exact_match import with_grid_key
from sillon.operators.neighbours import Axis, NeighbourIndex
from sillon.runtime import broadcast_if_small, run_concurrently, precompute
from sillon.sources.storage import find_published_path, replacing
from sillon.sources.tables import table_path

# The two large tables are partitioned by root and sorted by these columns within each partition.
_SORT_KEYS = {"cells": "node", "cases": "grid_key"}


def save_history(history: History, folder: str) -> None:
    """Write the history and its index, replacing the folder's contents."""
    index = history.index
    spark = history.cases.sparkSession
    tables = {
        "cells": index.cells,
        "cases": index.with_roots(with_grid_key(history.cases, index.roles)),
        "searchable": index.searchable,
        "routes": index.routes,
        "roots": index.roots,
        **{
            f"cuts{level}": splits
            for level, splits in enumerate(index.subdivision.levels)
        },
    }
    metadata = {
        "roles": asdict(index.roles),
        "count": index.count,
        "sizes": asdict(index.sizes),
        "axes": list(map(asdict, index.axes)),
        "schemas": {name: table.schema.jsonValue() for name, table in tables.items()},
    }
    with replacing(spark, folder) as staging_dir:
        run_concurrently(
            spark,
            *(
                partial(_write_index_table, table, staging_dir, name)
                for name, table in tables.items()
            ),
        )
        spark.createDataFrame(pa.table({"value": [json.dumps(metadata)]})).write.text(
            f"{staging_dir}/description"
        )


def load_history(spark: SparkSession, folder: str) -> IndexedHistory:
    """Load a saved history with the roles and neighbour count its index was built with."""
    if not (index_dir := find_published_path(spark, folder)):
        raise FileNotFoundError(
            f"Found no history index in {folder}. Run index_history to build one."
        )
    metadata = json.loads(spark.read.text(f"{index_dir}/description").first().value)
    tables = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(
            table_path(index_dir, name)
        )
        for name, schema in metadata["schemas"].items()
    }
    cells = tables.pop("cells")
    cases = tables.pop("cases")
    searchable, routes, roots, *splits = run_concurrently(
        spark, *(partial(precompute, table) for table in tables.values())
    )
    axes = [Axis(**axis) for axis in metadata["axes"]]
    index = NeighbourIndex(
        Roles(**{kind: tuple(names) for kind, names in metadata["roles"].items()}),
        metadata["count"],
        CellSizes(**metadata["sizes"]),
        axes,
        searchable,
        routes,
        roots,
        cells,
        Subdivision(
            {axis.name: axis.extent for axis in axes},
            list(map(broadcast_if_small, splits)),
        ),
    )
    return IndexedHistory(cases, index)


def _write_index_table(table: DataFrame, folder: str, name: str) -> None:
    if sort_key := _SORT_KEYS.get(name):
        clustered_df = table.repartitionByRange("root", sort_key).sortWithinPartitions(
            "root", sort_key
        )
        clustered_df.write.partitionBy("root").parquet(table_path(folder, name))
    else:
        table.write.parquet(table_path(folder, name))
