"""Split texts into overlapping segments so that identical windows share an anchor. Runs on executors.

A window's anchor is its minimizer: the smallest hash of its ``kmers_per_window`` k-mers (fixed-length
substrings). It depends only on the window's bytes, and adjacent windows usually share it. A segment
is a run of at most ``kmers_per_window`` windows with the same anchor.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from sillon.llm.arrays import expand_counts, flatten_bytes, run_start_mask, splitmix64

_BYTE_HASHES = splitmix64(np.arange(1, 257))


def compute_segments(
    texts: pa.Array, window_size: int, kmers_per_window: int
) -> dict[str, np.ndarray | list[bytes]]:
    """Return the ``row``, ``start``, ``size``, ``anchor``, ``recurs`` flag and 128-bit ``digest`` of each segment.

    Each window of ``window_size`` bytes belongs to exactly one segment. Texts must be at least that
    long. A segment can contain duplicate windows only if ``recurs`` is set, meaning that the anchor
    stays the same after the k-mer that produced it leaves the window.
    """
    data, offsets = flatten_bytes(texts)
    hashes = _sliding_reduce(
        _BYTE_HASHES[np.frombuffer(data, np.uint8)],
        window_size - kmers_per_window + 1,
        _combine_hashes,
    )
    anchors = _sliding_reduce(
        hashes, kmers_per_window, lambda left, right, _: np.minimum(left, right)
    )

    bounds = np.unique(
        np.concatenate(
            (
                np.flatnonzero(run_start_mask(anchors)),
                offsets[:-1],
                offsets[1:] - window_size + 1,
            )
        )
    )
    run, index_in_run = expand_counts(-(np.diff(bounds) // -kmers_per_window))
    start = bounds[run] + index_in_run * kmers_per_window
    end = np.minimum(start + kmers_per_window, bounds[run + 1]) + window_size - 1
    row = np.searchsorted(offsets, start, "right") - 1
    within_text = end <= offsets[row + 1]
    row, start, end = row[within_text], start[within_text], end[within_text]
    recurrences = np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[:-1]) & (anchors[1:] == anchors[:-1])
    )
    return {
        "row": row,
        "start": (start - offsets[row]).astype(np.int32),
        "size": (end - start).astype(np.int32),
        "anchor": anchors[start].view(np.int64),
        "recurs": np.searchsorted(recurrences, start)
        < np.searchsorted(recurrences, end - window_size),
        "digest": [
            xxhash.xxh3_128_digest(data[lo:hi])
            for lo, hi in zip(start.tolist(), end.tolist())
        ],
    }


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The two spans in the last step may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        covered += step
        values = combine(values[:-step], values[step:], covered)
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    combined = left * (splitmix64(np.array([covered])) | 1)
    combined += right
    return combined
