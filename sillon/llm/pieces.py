"""Pre-tokenize a task's texts and deduplicate the pieces so that each distinct piece is encoded once.

Byte-level BPE tokenizers first split a text with ``SPLIT_PATTERN``, and no token crosses a split.
Most split points can be detected from two adjacent bytes, which is much cheaper than running the
regex. A piece that still contains several matches is split further during encoding.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

from sillon.llm.arrays import to_binary_array, flatten_bytes, rebatch_by_text_size
from sillon.llm.expressions import WHITE_SPACE

# Pre-tokenization regex of the public byte-level vocabularies: contractions, letters, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 1 << 20

# _VISIBLE is a UTF-8 lead byte that cannot start a whitespace character. _UNKNOWN is any other non-ASCII byte.
_ALNUM, _SYMBOL, _APOSTROPHE, _VISIBLE, _SPACE, _BREAK, _UNKNOWN = range(7)
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _classify_byte(byte: int) -> int:
    if byte >= 0x80:
        return _VISIBLE if byte >= 0xC0 and byte not in _SPACE_LEAD_BYTES else _UNKNOWN
    if chr(byte) in WHITE_SPACE:
        return _SPACE if chr(byte) == " " else _BREAK
    return (
        _ALNUM if chr(byte).isalnum() else _APOSTROPHE if chr(byte) == "'" else _SYMBOL
    )


def _is_last_space(first: int, second: int) -> bool:
    """Check whether ``first`` ends a whitespace run. The last character of a run always starts a match."""
    return first in (_SPACE, _BREAK) and second <= _VISIBLE


def _splits_between(first: int, second: int) -> bool:
    return (
        (first <= _APOSTROPHE and second in (_SPACE, _BREAK))
        or (first, second)
        in ((_ALNUM, _SYMBOL), (_ALNUM, _APOSTROPHE), (_SYMBOL, _ALNUM))
        or (first == _BREAK and second <= _VISIBLE)
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
_SPLIT_BEFORE = bytes(_is_last_space(*divmod(pair, 16)) for pair in range(256))
_SPLIT_BETWEEN = bytes(_splits_between(*divmod(pair, 16)) for pair in range(256))


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at a subset of ``SPLIT_PATTERN`` boundaries. Return the pieces and each text's offset into them."""
    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(
        data.translate(_BYTE_CLASSES) + bytes([_UNKNOWN]), np.uint8
    )
    next_classes = byte_classes.copy()
    next_classes[offsets] = _UNKNOWN
    pairs = (byte_classes[:-1] * 16 + next_classes[1:]).tobytes()
    is_boundary = np.append(np.frombuffer(pairs.translate(_SPLIT_BEFORE), bool), False)
    is_boundary[1:] |= np.frombuffer(pairs.translate(_SPLIT_BETWEEN), bool)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return to_binary_array(data, starts), np.searchsorted(starts, offsets)


def encode_by_pieces(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    blocks_per_call: int,
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield blocks of rows in input order, each with the token ids of its binary ``text`` column.

    ``encode`` receives the distinct pieces of up to ``blocks_per_call`` blocks and returns a list of ids per piece.
    """
    for blocks in batched(rebatch_by_text_size(batches, BLOCK_BYTES), blocks_per_call):
        distinct_pieces, indices, block_offsets = _deduplicate_pieces(blocks)
        # Arrow's memory pool retains freed memory. Release it so that NumPy and later tasks can use it.
        pa.default_memory_pool().release_unused()
        encoded = encode(distinct_pieces)
        for block, offsets in zip(blocks, block_offsets):
            ids = encoded.take(indices[: offsets[-1]])
            indices = indices[offsets[-1] :]
            yield block, pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
        del blocks, distinct_pieces, indices, encoded
        pa.default_memory_pool().release_unused()


def _deduplicate_pieces(
    blocks: Iterable[pa.RecordBatch],
) -> tuple[pa.Array, pa.Array, tuple[np.ndarray, ...]]:
    pieces, block_offsets = zip(*(split_into_pieces(block["text"]) for block in blocks))
    dict_encoded = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
    return dict_encoded.dictionary, dict_encoded.indices, block_offsets
