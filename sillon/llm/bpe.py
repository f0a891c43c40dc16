"""Byte-level BPE encoding and decoding from a rank file, producing the same ids as tiktoken.

Each task collects the distinct words of thousands of documents and applies the merges to all of
them in one batch (``merge_replay``). No text is shuffled.

There are no special tokens. Every transformation returns one row per input row, preserves ``doc_id``
even if it is null or duplicated, and ignores other columns. Null text produces no tokens.
"""

import base64
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sillon.llm.arrays import (
    to_object_array,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    pack_token_ids,
)
from sillon.llm.expressions import select_id_and_bytes
from sillon.llm.merge_replay import MergeTable, MergeReplay
from sillon.llm.pieces import SPLIT_PATTERN, encode_by_pieces

MEGABYTES_PER_REPLAY = 16
PIECES_PER_BATCH = 1 << 14
ROWS_AT_ONCE = 256


def load_ranks(path: str) -> MergeTable:
    """Load a ``.tiktoken`` file (one base64 token and rank per line). Only the driver needs access to it."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return MergeTable(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    )


def encode(docs: DataFrame, merges: MergeTable) -> DataFrame:
    """Tokenize documents, returning ``doc_id`` and ``token_ids``."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in _encode_batches(batches, merges):
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})

    return select_id_and_bytes(docs).mapInArrow(
        encode_batches, "doc_id LONG, token_ids ARRAY<INT>"
    )


def decode(encoded_df: DataFrame, merges: MergeTable) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes, which may not be valid UTF-8.

    A null list decodes to empty bytes. Null and out-of-vocabulary ids decode to U+FFFD.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                chunk = batch.slice(start, ROWS_AT_ONCE)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": _decode_ids(chunk["token_ids"], merges),
                    }
                )

    token_ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    return token_ids_df.mapInArrow(decode_batches, "doc_id LONG, decoded BINARY")


def encode_and_decode(docs: DataFrame, merges: MergeTable) -> DataFrame:
    """Compute the ``encode`` and ``decode`` columns in one pass, plus ``packed_ids`` (little-endian uint32)."""

    def round_trip_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids in _encode_batches(batches, merges):
            columns = {
                "token_ids": ids,
                "packed_ids": pack_token_ids(ids),
                "decoded": _decode_ids(ids, merges),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = "doc_id LONG, token_ids ARRAY<INT>, packed_ids BINARY, decoded BINARY"
    return select_id_and_bytes(docs).mapInArrow(round_trip_batches, schema)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], merges: MergeTable
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    def encode_pieces(pieces: pa.Array) -> pa.ListArray:
        words, word_offsets = _pretokenize(pieces)
        ids = MergeReplay(merges, words).run()
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    return encode_by_pieces(batches, encode_pieces, MEGABYTES_PER_REPLAY)


def _pretokenize(pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ``SPLIT_PATTERN`` matches and each piece's offset into it."""
    find_matches = regex.compile(SPLIT_PATTERN).findall
    words, counts = [], []
    for start in range(0, len(pieces), PIECES_PER_BATCH):
        chunk = to_object_array(pieces[start : start + PIECES_PER_BATCH])
        matches = [find_matches(piece.decode(errors="replace")) for piece in chunk]
        words.append(pa.array(list(chain.from_iterable(matches)), pa.binary()))
        counts.extend(map(len, matches))
    return pa.chunked_array(words, pa.binary()).combine_chunks(), lengths_to_offsets(
        np.array(counts, np.int64)
    )


def _decode_ids(ids: pa.ListArray, merges: MergeTable) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = merges.tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(merges.tokens)))
    )
    data, offsets = flatten_bytes(
        tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
    )
    return to_binary_array(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )
