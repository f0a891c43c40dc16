"""Pack rows that share a key into compressed columnar batches to reduce shuffle cost.

Spark serialises, sorts and converts each shuffled row individually. For narrow rows, this overhead
exceeds the cost of most downstream processing.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

ROWS_PER_BATCH = 16_384
ROWS_AT_ONCE = 400_000
# Above this many keys, a buffer of ROWS_AT_ONCE rows has too few rows per key, so repartition by key first.
KEYS_AT_ONCE = 8_192


def pack_batches_by_key(
    df: DataFrame, keys: Sequence[str], n_keys: int
) -> tuple[DataFrame, Callable[[pa.Table], pa.Table]]:
    """Return the rows packed by key into a binary ``parcel`` column, and a function to unpack them on executors.

    ``keys`` must be non-null integer columns.
    """
    schema = to_arrow_schema(df.drop(*keys).schema)
    max_buffered_rows = ROWS_AT_ONCE

    def sort_and_pack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sort_indices = np.lexsort([batch[key].to_numpy() for key in keys])
        for start in range(0, len(sort_indices), ROWS_PER_BATCH):
            yield pack_sorted(batch.take(sort_indices[start : start + ROWS_PER_BATCH]))

    def pack_sorted(batch: pa.RecordBatch) -> pa.RecordBatch:
        key_values = np.array([batch[key].to_numpy() for key in keys])
        data = batch.select(schema.names).cast(schema)
        group_starts = np.r_[0, np.flatnonzero(np.diff(key_values).any(axis=0)) + 1]
        sizes, payloads = [], []
        for start, end in zip(group_starts, [*group_starts[1:], len(batch)]):
            serialized = data[start:end].serialize()
            sizes.append(serialized.size)
            payloads.append(pa.compress(serialized, "zstd", asbytes=True))
        arrays = [*(batch[key].take(group_starts) for key in keys), sizes, payloads]
        return pa.record_batch(arrays, [*keys, "n_bytes", "parcel"])

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= max_buffered_rows:
                batch, buffered = pa.concat_batches(buffered), []
                yield from sort_and_pack(batch)
        if sum(map(len, buffered)):
            batch, buffered = pa.concat_batches(buffered), []
            yield from sort_and_pack(batch)

    def unpack(packed: pa.Table) -> pa.Table:
        payloads_with_sizes = zip(packed["parcel"], packed["n_bytes"].to_pylist())
        decompressed = (
            pa.decompress(payload.as_buffer(), size, "zstd")
            for payload, size in payloads_with_sizes
        )
        batches = [pa.ipc.read_record_batch(buffer, schema) for buffer in decompressed]
        return pa.table(pa.concat_batches(batches)) if batches else schema.empty_table()

    if n_keys > KEYS_AT_ONCE:
        df = df.repartition(*keys).sortWithinPartitions(*keys)
    return (
        df.mapInArrow(
            pack_partition,
            f"{df.select(*keys).schema.toDDL()}, n_bytes LONG, parcel BINARY",
        ),
        unpack,
    )
