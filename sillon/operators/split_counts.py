"""Per-task class counts for the candidate splits of a tree's open nodes. Runs on executors.

Every input is encoded as a small integer: a bin index or a category index. A split (the ``test`` field)
sends a range of one input's codes to the right child. The root is node 1, and node ``n`` has children
``2n`` and ``2n + 1``. All sampling is hash-based, so it is reproducible across tasks and passes without
storing any samples.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

NODE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("tree_no", "node", "test", "n_samples", "n_good")]
)
# Sentinel ``test`` values for unsplit nodes: a leaf, pending the next pass, or deferred to a dedicated task.
LEAF, OPEN, SET_ASIDE = -1, -2, -3
MASKING_FRACTION = 1 / 16

# Map 16 random bits to a row's bootstrap weight using the inverse CDF of Poisson(1).
_POISSON_CDF = np.rint(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(10)])
)
_POISSON_LOOKUP = np.searchsorted(_POISSON_CDF, np.arange(2**16), "right").astype(
    np.uint8
)


class Block(NamedTuple):
    """A batch of training rows. ``codes[input, row]`` is ``2 * code + label``; ``tickets`` holds row id hashes."""

    codes: np.ndarray
    tickets: np.ndarray


@dataclass(frozen=True)
class SplitSearch:
    """Candidate splits, ordered by ``feature``, and the hyperparameters used to choose among them.

    A split matches the codes of its ``column`` in ``[low, high)``, where ``low`` is at least 1. Column
    ``c`` has ``widths[c]`` codes. Each node samples ``n_tried`` of the ``n_features`` features.
    """

    widths: np.ndarray
    feature: np.ndarray
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    n_features: int
    n_tried: int
    depth: int
    bootstrap: bool
    seed: int
    _factors: dict[int, np.uint32] = field(default_factory=dict, init=False, repr=False)

    def count(self, tree: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate split's open-node index and its counts of matching bad and good rows."""
        nodes = tree[tree["test"] == OPEN]
        node_indices, split_indices = self._candidates(nodes)
        # Each node has one histogram per required input, stored contiguously in a flat array.
        sizes = np.zeros((len(nodes), len(self.widths)), np.intp)
        sizes[node_indices, self.column[split_indices]] = (
            2 * self.widths[self.column[split_indices]]
        )
        offsets = sizes.cumsum().reshape(sizes.shape) - sizes
        active_offsets = np.where(sizes > 0, offsets, -1).tolist()
        histograms = np.zeros(sizes.sum(), np.int32)
        sample_weights = self.draw(tree["tree_no"][0], block)
        columns = list(block.codes)
        for node_index, rows in self.route(tree, OPEN, block, sample_weights):
            weights = _take_wrapped(sample_weights, rows).astype(np.int32)
            for codes, offset in zip(columns, active_offsets[node_index]):
                if offset >= 0:
                    np.add.at(
                        histograms[offset:],
                        _take_wrapped(codes, rows).astype(np.intp),
                        weights,
                    )
        prefix_sums = np.r_[0, 0, histograms].reshape(-1, 2).cumsum(axis=0)
        bin_offsets = offsets[node_indices, self.column[split_indices]] // 2
        return node_indices, prefix_sums.take(
            bin_offsets + self.high[split_indices], axis=0
        ) - prefix_sums.take(bin_offsets + self.low[split_indices], axis=0)

    def count_from(self, nodes: np.ndarray, histograms: np.ndarray) -> np.ndarray:
        """Count the bad and good rows matching each candidate split from (node, label, code) histograms."""
        node_indices, split_indices = self._candidates(nodes)
        prefix_sums = histograms.cumsum(axis=2)
        bin_offsets = (self.widths.cumsum() - self.widths - 1)[
            self.column[split_indices]
        ]
        return (
            prefix_sums[node_indices, :, bin_offsets + self.high[split_indices]]
            - prefix_sums[node_indices, :, bin_offsets + self.low[split_indices]]
        )

    def split(self, nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one tree's open ``nodes``, each with its best split or as a leaf, followed by their children."""
        node_indices, split_indices = self._candidates(nodes)
        n_samples = nodes["n_samples"][node_indices]
        n_good = nodes["n_good"][node_indices]
        right_samples = counts[:, 0] + counts[:, 1]
        right_good = counts[:, 1]
        child_counts = (n_samples - right_samples, n_good - right_good), (
            right_samples,
            right_good,
        )
        gain = _impurity(n_samples, n_good)
        for child_samples, child_good in child_counts:
            gain = gain - child_samples / np.maximum(n_samples, 1) * _impurity(
                child_samples, child_good
            )
        # Gain is positive exactly when a split changes the class ratio; comparing integers avoids rounding error.
        improving = np.flatnonzero(right_good * n_samples != n_good * right_samples)
        max_gain = np.full(len(nodes), -np.inf)
        np.maximum.at(max_gain, node_indices[improving], gain[improving])
        best = improving[gain[improving] == max_gain[node_indices[improving]]]
        best = best[np.unique(node_indices[best], return_index=True)[1]]

        node_arrays = [nodes.copy()]
        node_arrays[0]["test"] = LEAF
        node_arrays[0]["test"][node_indices[best]] = split_indices[best]
        for child_offset, (child_samples, child_good) in enumerate(child_counts):
            children = nodes[node_indices[best]]
            children["node"] = 2 * children["node"] + child_offset
            children["n_samples"], children["n_good"] = (
                child_samples[best],
                child_good[best],
            )
            node_arrays.append(self.opened(children))
        return np.concatenate(node_arrays)

    def opened(self, nodes: np.ndarray) -> np.ndarray:
        """Mark new nodes as open, unless they are pure or at the depth limit."""
        is_impure = (0 < nodes["n_good"]) & (nodes["n_good"] < nodes["n_samples"])
        nodes["test"] = np.where(
            is_impure & (nodes["node"] < 2**self.depth), OPEN, LEAF
        )
        return nodes

    def draw(
        self, tree_no: int, block: Block, row_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a tree's sample weights for all rows in the block, or only for ``row_indices``."""
        row_hashes = (
            block.tickets
            if row_indices is None
            else _take_wrapped(block.tickets, row_indices)
        )
        if not self.bootstrap:
            return np.ones(len(row_hashes), np.uint8)
        return _take_wrapped(_POISSON_LOOKUP, self._lots(tree_no, row_hashes) >> 16)

    def route(
        self, tree: np.ndarray, state: int, block: Block, copies: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each node's index among those in ``state`` and the in-bag rows (``copies > 0``) that reach it."""
        split_indices = tree["test"].tolist()
        state_indices = (np.cumsum(tree["test"] == state) - 1).tolist()
        left_children = np.searchsorted(tree["node"], 2 * tree["node"]).tolist()
        columns, lower_bounds, upper_bounds = (
            array.tolist() for array in (self.column, 2 * self.low, 2 * self.high)
        )
        # A boolean mask is faster than an index array while a node holds a large enough fraction of the rows.
        use_indices = (
            (tree["test"] == state)
            | (tree["n_samples"] < MASKING_FRACTION * tree["n_samples"][0])
        ).tolist()
        stack = [(0, copies > 0)]
        while stack:
            node, rows = stack.pop()
            split_index = split_indices[node]
            left = left_children[node]
            if not len(rows) or state != split_index < 0:
                continue
            if use_indices[node] and rows.dtype == bool:
                rows = rows.nonzero()[0]
            if split_index == state:
                yield state_indices[node], rows
                continue
            # Codes are unsigned, so values below the range wrap around and fail the upper bound check.
            codes = block.codes[columns[split_index]]
            low = lower_bounds[split_index]
            span = upper_bounds[split_index] - lower_bounds[split_index]
            if rows.dtype == bool:
                goes_right = rows & (codes - low < span)
                stack += (left, rows ^ goes_right), (left + 1, goes_right)
            else:
                goes_right = _take_wrapped(codes, rows) - low < span
                stack += (left, _take_wrapped(rows, (~goes_right).nonzero()[0])), (
                    left + 1,
                    _take_wrapped(rows, goes_right.nonzero()[0]),
                )

    def _lots(self, tree_no: int, row_hashes: np.ndarray) -> np.ndarray:
        """Return a tree-specific 32-bit hash for each row."""
        if tree_no not in self._factors:
            multiplier = np.random.default_rng([self.seed, tree_no]).integers(
                2**32, dtype=np.uint32
            )
            self._factors[tree_no] = multiplier | np.uint32(1)
        return row_hashes * self._factors[tree_no]

    def _candidates(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the node index and split index of every candidate split on each node's sampled features."""
        sampled_features = np.tile(np.arange(self.n_features), (len(nodes), 1))
        if self.n_tried < self.n_features:
            node_seeds = _splitmix64(
                _splitmix64(nodes["tree_no"] + (self.seed << 32)) + nodes["node"]
            )
            order = np.argpartition(
                _splitmix64(node_seeds[:, None] + sampled_features),
                self.n_tried,
                axis=1,
            )
            sampled_features = np.sort(order[:, : self.n_tried], axis=1)
        split_offsets = np.searchsorted(self.feature, np.arange(self.n_features + 1))
        sampled_features = sampled_features.ravel()
        n_splits = np.diff(split_offsets)[sampled_features]
        node_indices = np.repeat(
            np.arange(len(sampled_features)) // self.n_tried, n_splits
        )
        return node_indices, np.arange(len(node_indices)) + np.repeat(
            split_offsets[sampled_features] - (n_splits.cumsum() - n_splits), n_splits
        )


def replace_nodes(nodes: np.ndarray, state: int, new_nodes: np.ndarray) -> np.ndarray:
    """Replace the nodes in ``state`` with ``new_nodes`` and sort by tree and node number."""
    nodes = np.concatenate([nodes[nodes["test"] != state], new_nodes])
    return nodes[np.lexsort([nodes["node"], nodes["tree_no"]])]


def get_trees_in_state(nodes: np.ndarray, state: int) -> list[np.ndarray]:
    """Return the trees that have at least one node in ``state``."""
    trees = np.split(nodes, np.flatnonzero(np.diff(nodes["tree_no"])) + 1)
    return [tree for tree in trees if (tree["test"] == state).any()]


def _impurity(size: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Return the variance of the label, which is half its Gini impurity."""
    size = np.maximum(size, 1.0)
    good = good.astype(float)
    return (good - good * good / size) / size


def _take_wrapped(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # All indices are in range; "wrap" is used only because it is NumPy's fastest bounds-handling mode.
    return values.take(indices, mode="wrap")


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value."""
    bits = values.view(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> shift)) * np.uint64(multiplier)
    return (bits ^ (bits >> 31)).view(np.int64)
