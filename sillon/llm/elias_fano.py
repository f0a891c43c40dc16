"""Elias-Fano encoding of non-decreasing integers. Runs on executors.

Each value takes about ``2 + log2(largest / count)`` bits. The low bits are bit-packed. The high
bits are unary-coded: a zero starts each bucket of equal high bits, followed by a one for each
value in that bucket.
"""

import numpy as np

_SELECT_IN_BYTE = np.array(
    [
        [*(bit for bit in range(8) if byte >> bit & 1), *[0] * 8][:8]
        for byte in range(256)
    ]
)
# The widest field that a single 64-bit load can read at any bit offset within a byte.
MAX_BIT_WIDTH = 57


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty sequence as 64-bit words: header, low bits, high bits and rank directory."""
    values = values.astype(np.uint64)
    width = min(
        max((int(values[-1]) // len(values)).bit_length() - 1, 0), MAX_BIT_WIDTH
    )

    low = np.zeros(len(values) * width // 64 + 2, np.uint64)
    bits = values & (2**width - 1)
    bit_offsets = np.arange(len(values), dtype=np.uint64) * width
    np.add.at(low, bit_offsets >> 6, bits << (bit_offsets & 63))
    np.add.at(low, (bit_offsets >> 6) + 1, bits >> 1 >> (~bit_offsets & 63))

    unary = np.zeros(
        (len(values) + (int(values[-1]) >> width) + 2 + 63) // 64 * 64, bool
    )
    unary[(values >> width).astype(np.int64) + np.arange(1, len(values) + 1)] = True
    high = np.packbits(unary, bitorder="little").view("<u8")
    ones_before = np.cumsum(np.bitwise_count(high), dtype=np.uint32) - np.bitwise_count(
        high
    )
    zeros_before = np.arange(0, len(unary), 64, dtype=np.uint32) - ones_before
    header = np.array([len(values), width, values[-1], len(high)], np.uint64)
    return np.concatenate(
        (header, low, high, np.concatenate((ones_before, zeros_before)).view(np.uint64))
    )


class EliasFanoSequence:
    """A zero-copy reader for an encoded sequence, with vectorised lookups."""

    def __init__(self, words: np.ndarray) -> None:
        self._length, self._width, self._largest, n_high = words[:4].tolist()
        low = words[4 : -2 * n_high]
        self._high = words[-2 * n_high : -n_high]
        self._low_from_byte = np.ndarray(low.nbytes - 7, "<i8", low, strides=1)
        self._ones_before, self._zeros_before = (
            words[-n_high:].view(np.uint32).reshape(2, -1)
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, idx: np.ndarray) -> np.ndarray:
        return (self._select(idx, ones=True) - idx - 1) << self._width | self._low_bits(
            idx
        )

    def pairs(self, idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at ``idx`` and at ``idx + 1``."""
        bit_pos = self._select(idx, ones=True)
        highs = bit_pos - idx - 1, self._following(bit_pos, idx, ones=True) - idx - 2
        return highs[0] << self._width | self._low_bits(idx), highs[
            1
        ] << self._width | self._low_bits(idx + 1)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        above_max = targets > self._largest
        bucket = np.where(above_max, 0, targets) >> self._width
        low = targets & (2**self._width - 1)
        bucket_pos = self._select(bucket, ones=False)
        start = bucket_pos - bucket
        stop = self._following(bucket_pos, bucket, ones=False) - bucket - 1
        start[above_max] = self._length

        # Binary search by decreasing powers of two. Sort the largest buckets first so each step works on a prefix.
        steps = np.frexp((stop - start).clip(0))[1].astype(np.int8)
        order = np.argsort(-steps, kind="stable")
        below = start[order] - 1
        last = stop[order] - 1
        target_low = low[order]
        for power in reversed(range(steps.max(initial=0))):
            active = slice(np.count_nonzero(steps > power))
            probe = np.minimum(below[active] + 2**power, last[active])
            below[active] += (probe - below[active]) * (
                self._low_bits(probe) < target_low[active]
            )
        start[order] = below + 1
        return start, (start < stop) & (self._low_bits(start) == low)

    def _low_bits(self, idx: np.ndarray) -> np.ndarray:
        bit_offsets = idx * self._width
        return self._low_from_byte[bit_offsets >> 3] >> (bit_offsets & 7) & (
            2**self._width - 1
        )

    def _following(
        self, bit_pos: np.ndarray, rank: np.ndarray, ones: bool
    ) -> np.ndarray:
        """Return ``_select`` of ``rank + 1`` given the ``bit_pos`` of ``rank``. Both are usually in the same word."""
        bits = self._high[bit_pos >> 6] if ones else ~self._high[bit_pos >> 6]
        remaining = bits >> 1 >> (bit_pos & 63).view(np.uint64)
        next_pos = bit_pos + np.bitwise_count(remaining ^ (remaining - 1))
        misses = np.flatnonzero(remaining == 0)
        next_pos[misses] = self._select(rank[misses] + 1, ones)
        return next_pos

    def _select(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the 1 bit (0 bit if ``ones`` is false) with the given zero-based ``rank``."""
        rank_directory = self._ones_before if ones else self._zeros_before
        word_idx = np.searchsorted(rank_directory, rank.astype(np.uint32), "right") - 1
        bits = self._high[word_idx] if ones else ~self._high[word_idx]
        local_rank = (rank - rank_directory[word_idx]).astype(np.uint8)
        bit_offset = np.zeros(len(rank), np.uint8)
        for half in (32, 16, 8):
            count = np.bitwise_count(bits & (2**half - 1))
            in_upper_half = (local_rank >= count).view(np.uint8)
            local_rank -= count * in_upper_half
            bit_offset += half * in_upper_half
            bits >>= half * in_upper_half
        return (
            word_idx * 64
            + bit_offset
            + _SELECT_IN_BYTE[bits.astype(np.uint8), local_rank]
        )
