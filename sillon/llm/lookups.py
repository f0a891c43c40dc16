"""Look up keys from text blocks in numbered files, such as model shards.

If the files are small in total, every task can open all of them. Otherwise the keys are shuffled
by target file and the values are shuffled back to their block, so each task opens only a subset
of the files. Both strategies give the same results.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from sillon.llm.arrays import group_indices
from sillon.llm.ranges import get_shuffle_partitions
from sillon.llm.scratch import stored

BLOCKS_PER_TASK = 6
PAYLOAD_SCHEMA = "payload BINARY"
# Sentinel file id for the row that holds the serialised block itself.
BLOCK_SENTINEL = -1

# Non-empty integer arrays, keyed by name.
Block = Mapping[str, np.ndarray]
LookupResults = Iterable[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Lookup:
    """A sharded key-value lookup that runs either within a task or through a shuffle.

    ``questions`` groups a block's keys by file, yielding the file id, the positions in the block and
    their 64-bit keys. ``answer`` looks up keys in one file and returns values of ``dtype``. Keys and
    values have one column per position.
    """

    questions: Callable[[Block], Iterable[tuple[int, np.ndarray, np.ndarray]]]
    answer: Callable[[int, np.ndarray], np.ndarray]
    dtype: type

    def here(self, block: Block) -> LookupResults:
        """Look up a block's keys within the current task, yielding positions and their values."""
        return (
            (idx, self.answer(file_id, keys))
            for file_id, idx, keys in self.questions(block)
        )

    def routed(
        self,
        blocks: DataFrame,
        func: Callable[[Block, LookupResults], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Look up keys through a shuffle, then apply ``func`` to each block and its results.

        ``blocks`` must be serialised with ``frozen``. The lookup results match those of ``here``.
        """

        def process_block(table: pa.Table) -> pa.Table:
            by_file = {
                row["file"]: (row["values"], row["payload"])
                for row in table.to_pylist()
            }
            block = _deserialize_block(by_file[BLOCK_SENTINEL][1])
            results = (
                (idx, _dictionary_decode(*by_file[file_id], self.dtype))
                for file_id, idx, _ in self.questions(block)
            )
            return pa.Table.from_batches([func(block, results)])

        # Materialise the blocks so that their ids and contents are stable across downstream task retries.
        blocks = stored(
            blocks.withColumn("block", monotonically_increasing_id()), "blocks"
        )
        n_partitions = max(
            get_shuffle_partitions(blocks.sparkSession),
            blocks.count() // BLOCKS_PER_TASK,
        )
        responses = stored(
            self._answers(self._routed_keys(blocks, n_partitions)), "answers"
        )
        combined = responses.unionByName(
            blocks.withColumn("file", lit(BLOCK_SENTINEL)), allowMissingColumns=True
        )
        return (
            combined.repartition(n_partitions, "block")
            .groupBy("block")
            .applyInArrow(process_block, schema)
        )

    def _routed_keys(self, blocks: DataFrame, n_partitions: int) -> DataFrame:
        """Partition each block's keys by file, salted so that a file gets partitions in proportion to its key count."""

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(
                    batch["block"].to_pylist(), batch["payload"]
                ):
                    requests = [
                        (file_id, len(idx), pack_matrix(keys))
                        for file_id, idx, keys in self.questions(
                            _deserialize_block(payload.as_py())
                        )
                    ]
                    file_ids, key_counts, packed_keys = zip(*requests)
                    n_salts = np.array(key_counts) * n_partitions // sum(key_counts) + 1
                    columns = [
                        [block_id] * len(requests),
                        pa.array(file_ids, pa.int32()),
                        n_salts,
                        packed_keys,
                    ]
                    yield pa.record_batch(
                        columns, ["block", "file", "lanes", "payload"]
                    )

        requests_df = blocks.mapInArrow(
            build_requests, "block LONG, file INT, lanes LONG, payload BINARY"
        )
        partition_id = (
            col("file") * col("lanes") + pmod(xxhash64("block"), "lanes")
        ) % n_partitions
        return requests_df.repartitionById(
            n_partitions, partition_id.cast("int")
        ).sortWithinPartitions("file")

    def _answers(self, requests_df: DataFrame) -> DataFrame:
        """Look up each row's keys and dictionary-encode the results as distinct ``values`` and ``payload`` indices."""

        def build_responses(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file_id, row_idx in group_indices(batch["file"].to_numpy()):
                    requests = batch.take(row_idx)
                    key_matrices = [
                        unpack_matrix(payload)
                        for payload in requests["payload"].to_pylist()
                    ]
                    ends = np.cumsum([keys.shape[1] for keys in key_matrices])
                    responses = np.split(
                        self.answer(file_id, np.concatenate(key_matrices, axis=1)),
                        ends[:-1],
                        axis=1,
                    )
                    columns = [
                        requests["block"],
                        requests["file"],
                        *zip(*map(_dictionary_encode, responses)),
                    ]
                    yield pa.record_batch(
                        columns, ["block", "file", "values", "payload"]
                    )

        return requests_df.mapInArrow(
            build_responses,
            "block LONG, file INT, values ARRAY<BINARY>, payload BINARY",
        )


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of 64-bit integers with Zstandard, one byte plane at a time."""
    matrix = np.ascontiguousarray(matrix, "<i8")
    width = max((int(matrix.view("<u8").max()).bit_length() + 7) // 8, 1)
    planes = (
        matrix.view(np.uint8).reshape(*matrix.shape, 8)[:, :, :width].transpose(2, 0, 1)
    )
    # Byte distributions differ by plane, so entropy-code each separately. Short matches cost more than they save.
    params = zstandard.ZstdCompressionParameters.from_level(
        1, source_size=planes.size, min_match=7
    )
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj(
        planes.size
    )
    chunks = [bytes([width, len(matrix)])]
    for plane in np.ascontiguousarray(planes).reshape(-1, matrix.shape[1]):
        chunks += compressor.compress(plane), compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, compressor.flush()])


def unpack_matrix(packed: bytes) -> np.ndarray:
    """Decompress a matrix packed by ``pack_matrix``."""
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        packed[0], packed[1], -1
    )
    return sum(
        plane.astype(np.int64) << 8 * byte_idx for byte_idx, plane in enumerate(planes)
    )


def frozen(block: Block) -> pa.RecordBatch:
    """Serialise a block as a single compressed ``PAYLOAD_SCHEMA`` row."""
    batch = pa.record_batch(
        {name: [pack_matrix(array[None])] for name, array in block.items()}
    )
    return pa.record_batch(
        {
            "payload": [
                batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes()
            ]
        }
    )


def _deserialize_block(payload: bytes) -> Block:
    (row,) = pa.ipc.open_stream(payload).read_next_batch().to_pylist()
    return {name: unpack_matrix(packed)[0] for name, packed in row.items()}


def _dictionary_encode(values: np.ndarray) -> tuple[list[bytes], bytes]:
    rows = [pa.array(row).dictionary_encode() for row in values]
    return [row.dictionary.to_numpy().tobytes() for row in rows], pack_matrix(
        np.stack([row.indices for row in rows])
    )


def _dictionary_decode(
    dictionaries: list[bytes], packed_idx: bytes, dtype: type
) -> np.ndarray:
    return np.stack(
        [
            np.frombuffer(values, dtype)[idx]
            for values, idx in zip(dictionaries, unpack_matrix(packed_idx))
        ]
    )
