"""Executor-side helpers for representing text and other ragged data as flat arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sillon.llm.expressions import WHITE_SPACE

# Per-row overhead added to the text size, so that batches of very short texts are also bounded.
ROW_BYTES = 256
# 2^64 divided by the golden ratio. As an increment, it covers all 64-bit values evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch. Text ``i`` has words ``hashes[codes[offsets[i]:offsets[i + 1]]]``."""

    hashes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, closing each batch once its ``text`` size plus row overhead reaches ``target_bytes``."""
    buffered, remaining = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            buffered.append(batch.slice(start, stop - start))
            remaining = remaining - (offsets[stop] - offsets[start])
            start = stop
            if remaining <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group ``i`` into ``counts[i]`` entries; return each entry's group and 0-based position in it."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - lengths_to_offsets(counts)[group_idx]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with its indices in ascending order. Keys are small non-negative integers."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets."""
    _, offsets, data = texts.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_token_ids(ids: pa.ListArray) -> pa.Array:
    """Pack each list of token ids as little-endian unsigned 32-bit integers."""
    return to_binary_array(
        ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy() * 4
    )


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and lowercase ASCII letters. Words are identified by their 64-bit hash."""
    data, offsets = flatten_bytes(texts)
    in_word = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
    after_boundary = np.concatenate(([True], ~in_word))
    after_boundary[offsets] = True
    starts = in_word & after_boundary[:-1]
    word_bytes = data.lower().translate(None, WHITE_SPACE.encode())
    encoded = to_binary_array(
        word_bytes, np.append(np.flatnonzero(starts[in_word]), len(word_bytes))
    ).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_object_array(encoded.dictionary)), np.uint64
    )
    return TokenizedTexts(
        hashes,
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(starts), offsets),
    )


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert bytes or strings to a NumPy object array; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)
