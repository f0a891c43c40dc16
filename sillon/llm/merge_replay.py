"""Vectorized application of BPE merges to a batch of words. Runs on executors.

Words are stored contiguously as linked lists of tokens. An inverted index maps each mergeable pair
to its positions. Merges are applied in ascending rank order, each at all of its positions in one
step, and only the pairs adjacent to a merged token are reindexed.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sillon.llm.arrays import flatten_bytes, lengths_to_offsets, run_start_mask

_NONE = -1
_PAIRS_PER_BATCH = 1 << 19


class MergeTable:
    """Lookup table of the mergeable token pairs in a BPE vocabulary. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._merged = np.append(merged, _NONE).astype(np.int32)
        # Flag tokens whose creation may enable a lower-ranked merge, which must then be applied first.
        self.unlocks_lower = np.zeros(len(self.tokens), bool)
        self.unlocks_lower[
            np.concatenate((left[left > merged], right[right > merged]))
        ] = True

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the token each pair merges into, or -1 if the pair is not mergeable."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


class MergeReplay:
    """BPE merge state for a batch of non-empty words. A sentinel position represents "no neighbour"."""

    def __init__(self, merges: MergeTable, words: pa.Array) -> None:
        data, self._offsets = flatten_bytes(words)
        self._merges, self._edge = merges, len(data)
        self._token = np.append(
            merges.byte_ids[np.frombuffer(data, np.uint8)], np.int32(_NONE)
        )
        self._next = np.arange(1, len(data) + 2, dtype=np.int32)
        self._previous = self._next - 2
        self._next[self._offsets[1:] - 1] = self._previous[self._offsets[:-1]] = (
            self._edge
        )

        # A word in the vocabulary is encoded as one token, even if no sequence of merges produces it.
        word_ids = pc.index_in(words, merges.tokens).fill_null(_NONE).to_numpy()
        self._token[:-1][np.repeat(word_ids != _NONE, np.diff(self._offsets))] = _NONE
        self._token[self._offsets[:-1][word_ids != _NONE]] = word_ids[word_ids != _NONE]

        self._pair_rank = np.full(len(data) + 1, _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []
        for start in range(0, len(data), _PAIRS_PER_BATCH):
            self._index(
                np.arange(
                    start, min(start + _PAIRS_PER_BATCH, len(data)), dtype=np.int32
                )
            )

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self._queue:
            rank = heapq.heappop(self._queue)
            positions = np.concatenate(self._positions.pop(rank))
            positions = np.sort(positions[self._pair_rank[positions] == rank])
            if len(positions):
                self._merge(self._due(positions[run_start_mask(positions)], rank), rank)
        remaining = np.flatnonzero(self._token != _NONE)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, self._offsets), self._token[remaining]
        )

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Select the positions that sequential left-to-right BPE would merge next."""
        if self._merges.unlocks_lower[rank]:
            leftmost = run_start_mask(
                np.searchsorted(self._offsets, positions, "right")
            )
            self._index(positions[~leftmost])
            return positions[leftmost]
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        chain_starts = np.flatnonzero(np.append(True, ~overlaps))
        return positions[
            (np.arange(len(positions)) - chain_starts[lengths_to_offsets(~overlaps)])
            % 2
            == 0
        ]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._next[positions]
        self._token[positions] = rank
        self._token[right_positions] = self._pair_rank[right_positions] = _NONE
        self._next[positions] = successors = self._next[right_positions]
        self._previous[successors] = positions
        predecessors = self._previous[positions]
        self._index(
            np.concatenate((positions, predecessors[predecessors != self._edge]))
        )

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs starting at these positions. Stale entries are filtered later using ``_pair_rank``."""
        self._pair_rank[positions] = ranks = self._merges.rank_of(
            self._token[positions], self._token[self._next[positions]]
        )
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._queue, rank)
            self._positions[rank].append(positions[start:stop])
