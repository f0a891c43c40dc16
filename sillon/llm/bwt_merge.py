"""Find repeated substrings by merging Burrows-Wheeler transforms (BWTs). Runs on executors.

Suffixes are sorted only within each shard. Their order across shards is found by refining an
interleave (Holt and McMillan, 2014): a stable sort of the interleave by BWT symbol extends the
ordering from the first ``h`` bytes to the first ``h + 1``. Suffixes with a common prefix of
``h`` bytes form an interval. As in the Gap algorithm (Egidi and Manzini, 2017), singleton
intervals are already resolved and are skipped in later passes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sillon.llm.arrays import (
    expand_counts,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
)

SHARDS = 8
# Symbol encoding: 0 terminates a shard, 1 terminates a text, and byte values are offset by 2.
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7
# One pass refines the interleave by up to 2 ** _DOUBLINGS bytes, treated as a single symbol.
_DOUBLINGS = 4


class BurrowsWheelerTransform(NamedTuple):
    """A BWT and its suffix array: the preceding symbol and start position of each sorted suffix."""

    symbols: np.ndarray
    suffixes: np.ndarray


def transform(symbols: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT by prefix doubling over tied suffixes. The input must end in a unique 0 sentinel."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(_SYMBOLS_PER_KEY, np.int64))
    keys = np.zeros(size, np.int64)
    for step in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[step : step + size]

    suffixes = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    depth = _SYMBOLS_PER_KEY
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied[order]]
        is_run_start = run_start_mask(keys[order])
        rank[reordered] = np.maximum.accumulate(tied * is_run_start)
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[still_tied]
        reordered = reordered[still_tied]
        keys = rank[reordered] * size + rank[reordered + depth]
        depth *= 2
    return BurrowsWheelerTransform(symbols[suffixes - 1], suffixes)


def common_prefix_intervals(
    shards: Sequence[BurrowsWheelerTransform], rows: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the suffixes in ``rows`` backwards by ``length`` bytes, and merge them on that prefix.

    Row indices are global across shards. Returns, in merged order, the rows of the extended suffixes
    that share their prefix with another, and the interval id of each.
    """
    shard_offsets = lengths_to_offsets([len(shard.symbols) for shard in shards])
    bwt_bytes = (
        (np.concatenate([shard.symbols for shard in shards]) - 2)
        .astype(np.uint8)
        .astype(np.uint32)
    )
    base_lf_mapping = np.empty(shard_offsets[-1], np.int32)
    for offset, shard in zip(shard_offsets, shards):
        base_lf_mapping[offset + np.argsort(shard.symbols, kind="stable")] = np.arange(
            offset, offset + len(shard.symbols)
        )
    strides = [(bwt_bytes, base_lf_mapping)]
    for _ in range(_DOUBLINGS):
        strides.append(_double_symbols(*strides[-1]))
    passes = [strides[-1]] * (length >> _DOUBLINGS) + [
        strides[bit] for bit in range(_DOUBLINGS) if length >> bit & 1
    ]

    intervals = np.zeros(len(rows), np.int32)
    for symbols, lf_mapping in passes:
        # Store the previous position in the low 32 bits as a tie-breaker to make the sort stable.
        keys = np.empty((len(rows), 2), "<u4")
        keys[:, 0], keys[:, 1] = np.arange(len(rows)), symbols.take(rows)
        keys.view("<u8").sort(axis=0)
        order = keys[:, 0].astype(np.intp)
        is_run_start = run_start_mask(keys[:, 1]) | run_start_mask(
            intervals.take(order)
        )
        still_tied = ~is_run_start
        still_tied[:-1] |= ~is_run_start[1:]
        rows = lf_mapping.take(rows.take(order[still_tied]))
        intervals = np.cumsum(is_run_start[still_tied], dtype=np.int32)
    return rows, intervals


def _double_symbols(
    symbols: np.ndarray, lf_mapping: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and LF mapping over symbol pairs. Pairs wider than 32 bits are replaced by their dense rank."""
    bits = int(symbols.max()).bit_length()
    pairs = symbols.take(lf_mapping).astype(np.uint64) << bits | symbols
    if bits > 16:
        _, pairs = np.unique(pairs, return_inverse=True)
    return pairs.astype(np.uint32), lf_mapping.take(lf_mapping)


def find_repeated_spans(
    texts: pa.Array, text_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each run of ``length``-byte windows that occur at least twice.

    ``text_counts`` is the number of occurrences of each text. Texts must be at least ``length`` bytes long.
    Sharding is round-robin, so similar texts should be adjacent: shards with fewer repeats sort faster.
    """
    shard_order = np.argsort(np.arange(len(texts)) % SHARDS, kind="stable")
    data, offsets = flatten_bytes(texts.take(shard_order))
    symbols = np.insert(
        np.frombuffer(data, np.uint8).astype(np.uint16) + 2, offsets[1:], 1
    )
    text_starts = offsets + np.arange(len(offsets))
    shard_offsets = text_starts[lengths_to_offsets(np.bincount(shard_order % SHARDS))]
    symbols[shard_offsets[1:] - 1] = 0
    shards = [
        transform(shard_symbols)
        for shard_symbols in np.split(symbols, shard_offsets[1:-1])
    ]
    positions = np.concatenate(
        [offset + shard.suffixes for offset, shard in zip(shard_offsets, shards)]
    )

    text_idx, offset_in_text = expand_counts(np.diff(offsets) - length + 1)
    window_starts = text_starts[text_idx] + offset_in_text
    occurrences = np.zeros(len(symbols), np.int64)
    occurrences[window_starts] = text_counts[shard_order][text_idx]
    follows_window = np.roll(occurrences > 0, length)
    rows, intervals = common_prefix_intervals(
        shards, np.flatnonzero(follows_window[positions]), length
    )
    occurrences[positions[rows]] = np.bincount(intervals, occurrences[positions[rows]])[
        intervals
    ]

    run_starts, run_ends = (
        np.flatnonzero(np.diff(occurrences > 1, prepend=False)).reshape(-1, 2).T
    )
    text_idx = np.searchsorted(text_starts, run_starts, "right") - 1
    return (
        shard_order[text_idx],
        run_starts - text_starts[text_idx],
        run_ends - text_starts[text_idx] + length - 1,
    )
