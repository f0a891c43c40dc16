"""Tests that distributed lookups, with keys shuffled by file, return the same values as local lookups."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark import TaskContext

from sillon.llm.arrays import group_indices
from sillon.llm.lookups import (
    PAYLOAD_SCHEMA,
    Lookup,
    frozen,
    pack_matrix,
    unpack_matrix,
)


@given(arrays(np.int64, array_shapes(min_dims=2, max_dims=2)))
def test_pack_matrix_round_trips(matrix):
    assert unpack_matrix(pack_matrix(matrix)).tolist() == matrix.tolist()


def test_routes_cold_files_to_one_task_and_hot_file_to_several(spark):
    def make_blocks(batches):
        for block_id in (
            block_id for batch in batches for block_id in batch["id"].to_pylist()
        ):
            yield frozen(
                {
                    "keys": block_id * 1000 + np.arange(1000),
                    "files": np.maximum(np.arange(1000) - 900, 0),
                }
            )

    def build_requests(block):
        return (
            (file, indices, block["keys"][None, indices])
            for file, indices in group_indices(block["files"])
        )

    def look_up_keys(file, keys):
        return np.concatenate(
            (keys * 2 + file, np.full_like(keys, TaskContext.get().partitionId()))
        )

    def merge_responses(block, responses):
        values = np.empty((2, len(block["keys"])), np.int64)
        for indices, file_values in responses:
            values[:, indices] = file_values
        return pa.record_batch(
            [block["keys"], block["files"], *values], ["key", "file", "value", "task"]
        )

    blocks = spark.range(48).mapInArrow(make_blocks, PAYLOAD_SCHEMA)
    lookup = Lookup(build_requests, look_up_keys, np.int64)
    rows = lookup.routed(
        blocks, merge_responses, "key LONG, file LONG, value LONG, task LONG"
    ).collect()
    assert sorted(row.key for row in rows) == list(range(48_000))
    assert all(row.value == row.key * 2 + row.file for row in rows)
    tasks_per_file = Counter(file for file, _ in {(row.file, row.task) for row in rows})
    assert tasks_per_file.pop(0) >= 4 and set(tasks_per_file.values()) == {1}
