"""Store rows as compressed columnar blocks for repeated full scans on executors.

Converting Spark rows to Arrow costs more than most of the fitting that follows, so it is done only once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sillon.runtime import materialize, num_partitions_for_rows

COPIES_COLUMN = "copies"
AGGREGATION_BATCH_SIZE = 200_000
# Minimum number of rows that justifies a separate task.
MIN_TASK_ROWS = 12_000


@dataclass(frozen=True)
class PackedRows:
    """Rows with ``schema`` stored as Arrow ``blocks``. Reads skip rows matching a (column, value) in ``left_out``."""

    blocks: DataFrame
    schema: StructType
    left_out: tuple[tuple[str, int], ...] = ()

    @classmethod
    def store(cls, df: DataFrame, max_rows: int) -> "PackedRows":
        """Pack the rows and checkpoint them, so that a retried task reads the same data.

        Blocks are repartitioned based on ``max_rows``, an upper bound on the row count, regardless of file splits.
        """

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            for batch in filter(len, batches):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch)
                yield pa.record_batch([[sink.getvalue().to_pybytes()]], ["block"])

        num_partitions = min(
            num_partitions_for_rows(df.sparkSession, max_rows),
            max_rows // MIN_TASK_ROWS + 1,
        )
        return cls(
            materialize(
                df.mapInArrow(pack_partition, "block BINARY").repartition(
                    num_partitions
                )
            ),
            df.schema,
        )

    def without(self, name: str, value: int) -> "PackedRows":
        """Return a view of the rows where column ``name`` differs from ``value``, reusing the stored blocks."""
        return replace(self, left_out=(*self.left_out, (name, value)))

    def map(
        self, func: Callable[[pa.Table], pa.RecordBatch], schema: str, at_once: int
    ) -> DataFrame:
        """Apply ``func`` to batches of roughly ``at_once`` rows."""
        exclusions = self.left_out

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            options = pa.ipc.IpcReadOptions(use_threads=False)
            buffered = []
            for batch in batches:
                for block in batch["block"]:
                    table = pa.ipc.open_stream(
                        block.as_py(), options=options
                    ).read_all()
                    for name, value in exclusions:
                        table = table.filter(pc.not_equal(table[name], value))
                    buffered.append(table)
                    if sum(map(len, buffered)) >= at_once:
                        yield func(pa.concat_tables(buffered))
                        buffered = []
            if sum(map(len, buffered)):
                yield func(pa.concat_tables(buffered))

        return self.blocks.mapInArrow(map_partition, schema)

    def tally(self, names: Sequence[str]) -> DataFrame:
        """Return rows weighted by ``COPIES_COLUMN`` that preserve the value counts of each given column.

        Values in the same output row are unrelated, so the result is only valid for per-column statistics.
        """

        def align_value_counts(table: pa.Table) -> pa.RecordBatch:
            value_counts = [pc.value_counts(table[name]) for name in names]
            run_ends = [
                np.cumsum(column.field("counts").to_numpy()) for column in value_counts
            ]
            boundaries = np.unique(np.concatenate(run_ends))
            values = [
                column.field("values").take(np.searchsorted(ends, boundaries))
                for column, ends in zip(value_counts, run_ends)
            ]
            return pa.record_batch(
                [*values, np.diff(boundaries, prepend=0)], [*names, COPIES_COLUMN]
            )

        schema = StructType([self.schema[name] for name in names]).toDDL()
        return materialize(
            self.map(
                align_value_counts,
                f"{schema}, {COPIES_COLUMN} LONG",
                AGGREGATION_BATCH_SIZE,
            )
        )
