"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

A directory holds one stream of token ids, in ascending ``doc_id`` order, split into shards:

- ``shard-N.tokens``: token ids, as little-endian unsigned 16-bit integers, or 32-bit if needed;
- ``shard-N.offsets``: unsigned 64-bit offsets into those tokens: each document's start, then the end;
- ``shard-N.docs``: document ids, as signed 64-bit integers;
- ``manifest``: one JSON line per shard, written last. ``token_base`` and ``doc_base`` are prefix
  sums of the shard sizes, and give the shard's offset in the whole stream.

Every row is a document terminated by ``end_id``, so a null text yields only that id. Ties on ``doc_id``
are broken by text. Rows with a null id come last and have no entry in the ``.docs`` file.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit
from tokenizers import Tokenizer, pre_tokenizers

from sillon.llm.arrays import to_object_array, pack_token_ids, rebatch_by_text_size
from sillon.llm.expressions import select_id_and_bytes
from sillon.llm.pieces import BLOCK_BYTES, encode_by_pieces
from sillon.llm.ranges import number_key, partition_by_range, get_shuffle_partitions
from sillon.sources.storage import is_committed, create_directory, get_qualified_uri
from sillon.sources.task_files import AtomicFileWriter, open_file

SHARD_SCHEMA = "shard LONG, dtype STRING, n_docs LONG, n_tokens LONG"
MANIFEST_SCHEMA = f"{SHARD_SCHEMA}, doc_base LONG, token_base LONG"
MEGABYTES_PER_BATCH = 32
TEXTS_PER_BATCH = 512
TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, folder: str
) -> None:
    """Tokenize every text with a Hugging Face ``tokenizers`` file and write the ids to a new directory.

    No special tokens are added, and special token strings in the input are encoded as ordinary text.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    dtype = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    uri = create_directory(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, blocks in groupby(
            _tokenize_batches(batches, broadcast_tokenizer.value),
            lambda pair: pair[0]["range_no"][0].as_py(),
        ):
            counts = _write_shard(_shard_path_prefix(uri, shard), blocks, end_id, dtype)
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "dtype": dtype, **counts}]
            )

    shards = (
        partition_by_range(select_id_and_bytes(docs), number_key(col("doc_id")))
        .select("range_no", "row.*")
        .sortWithinPartitions(asc_nulls_last("doc_id"), "text")
        .mapInArrow(write_partition, SHARD_SCHEMA)
    )
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offsets = {
        f"{unit}_base": coalesce(F.sum(f"n_{unit}s").over(preceding_window), lit(0))
        for unit in ("doc", "token")
    }
    shards.withColumns(base_offsets).write.json(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, its global ``start`` offset, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, with ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    if not is_committed(spark, f"{folder}/manifest"):
        raise FileNotFoundError(f"{folder} holds no complete set of token files.")
    uri = get_qualified_uri(spark, folder)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for block in _read_shard(
                _shard_path_prefix(uri, entry["shard"]),
                entry["dtype"],
                entry["token_base"],
            ):
                yield (
                    block.set_column(3, "token_ids", pack_token_ids(block["token_ids"]))
                    if packed
                    else block
                )

    manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest")
    schema = f"doc_id LONG, start LONG, n_tokens LONG, token_ids {'BINARY' if packed else 'ARRAY<INT>'}"
    partitioned_manifest = manifest.repartitionById(
        get_shuffle_partitions(spark), col("shard").cast("int")
    )
    return partitioned_manifest.mapInArrow(read_shards, schema)


def _shard_path_prefix(uri: str, shard: int) -> str:
    return f"{uri}/shard-{shard:06d}"


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        chunks, list_type = [], pa.list_(pa.int32())
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            decoded_texts = [
                text.decode(errors="replace")
                for text in to_object_array(texts[start : start + TEXTS_PER_BATCH])
            ]
            encodings = tokenizer.encode_batch_fast(
                decoded_texts, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], list_type))
        return pa.chunked_array(chunks, list_type).combine_chunks()

    if _only_splits_by_pattern(tokenizer):
        return encode_by_pieces(batches, encode, MEGABYTES_PER_BATCH)
    return (
        (block, encode(block["text"]))
        for block in rebatch_by_text_size(batches, BLOCK_BYTES)
    )


def _only_splits_by_pattern(tokenizer: Tokenizer) -> bool:
    """Return whether encoding a text piece by piece is guaranteed to match encoding it whole."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _write_shard(
    prefix: str,
    blocks: Iterable[tuple[pa.RecordBatch, pa.ListArray]],
    end_id: int,
    dtype: str,
) -> dict[str, int]:
    n_docs = n_tokens = 0
    with AtomicFileWriter(f"{prefix}.tokens") as tokens, AtomicFileWriter(
        f"{prefix}.offsets"
    ) as offsets, AtomicFileWriter(f"{prefix}.docs") as docs:
        offsets.write(np.zeros(1, "<u8"))
        for block, token_ids in blocks:
            ends = token_ids.offsets.to_numpy()[1:]
            tokens.write(
                np.insert(token_ids.values.to_numpy().astype(dtype), ends, end_id)
            )
            offsets.write(
                (np.arange(1, len(block) + 1) + ends + n_tokens).astype("<u8")
            )
            docs.write(block["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(block), n_tokens + len(
                token_ids.values
            ) + len(block)
    return {"n_docs": n_docs, "n_tokens": n_tokens}


def _read_shard(prefix: str, dtype: str, token_base: int) -> Iterator[pa.RecordBatch]:
    tokens, offsets, non_null_ids = (
        np.frombuffer(open_file(f"{prefix}.{extension}").read_buffer(), file_dtype)
        for extension, file_dtype in (
            ("tokens", dtype),
            ("offsets", "<i8"),
            ("docs", "<i8"),
        )
    )
    doc_ids = pa.concat_arrays(
        [
            pa.array(non_null_ids),
            pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64()),
        ]
    )
    start = 0
    while start < len(doc_ids):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + TOKENS_PER_BATCH)),
            len(doc_ids),
        )
        bounds = offsets[start : stop + 1]
        token_ids = pa.ListArray.from_arrays(
            bounds - bounds[0], tokens[bounds[0] : bounds[-1]].astype(np.int32)
        )
        span_columns = {"start": bounds[:-1] + token_base, "n_tokens": np.diff(bounds)}
        yield pa.record_batch(
            {"doc_id": doc_ids[start:stop], **span_columns, "token_ids": token_ids}
        )
        start = stop
