"""Vectorized tree traversal for one Arrow batch of plots. Runs on executors.

As one SQL expression, a forest's ten thousand branches would take Spark longer to compile than to
evaluate, and would be too large for the JVM to optimize.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of (plot, tree) pairs traversed at once; small enough to fit in the CPU cache.
PATHS_PER_BATCH = 16_384
# Batches with at least this many plots use bitset traversal for shallow trees. These limits do not affect results.
MIN_SET_PLOTS = 2_000
MAX_BITSET_PLOTS = 16_384
MAX_BITSET_DEPTH = 11
MAX_BITSET_TREES = 1_024
MAX_BITSET_SPLITS = 16_384

# (number of leading trees to use, maximum depth). None means no limit.
Cut = tuple[int | None, int | None]


class Trees(NamedTuple):
    """A batch of whole trees as node-indexed arrays. ``tests`` lists the input and category of each ``feature``.

    ``splits`` holds one node per distinct (feature, threshold), and ``split_no`` each internal node's index into it.
    """

    n_trees: int
    depth: int
    tests: Sequence[Sequence[str]]
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    p_good: np.ndarray
    splits: np.ndarray
    split_no: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> "Trees":
        """Build trees from their rows in a node table."""
        # In this order a node's right child directly follows its left child.
        nodes = nodes.append_column(
            "level", pc.utf8_length(nodes["node_path"])
        ).sort_by(
            [
                ("level", "ascending"),
                ("tree_no", "ascending"),
                ("node_path", "ascending"),
            ]
        )
        node_keys = pc.binary_join_element_wise(
            nodes["tree_no"].cast(pa.string()), nodes["node_path"], ""
        )
        left = (
            pc.index_in(pc.binary_join_element_wise(node_keys, "L", ""), node_keys)
            .fill_null(0)
            .to_numpy()
        )
        is_internal = ~nodes["is_leaf"].to_numpy()
        feature_keys = pc.binary_join_element_wise(
            nodes["colonne"], nodes["category"], "="
        ).filter(is_internal)
        feature_keys = feature_keys.combine_chunks().dictionary_encode()
        is_categorical = pc.not_equal(nodes["category"], "").to_numpy()
        feature = np.zeros(len(nodes), np.int64)
        feature[is_internal] = feature_keys.indices
        # A leaf points to itself, so all paths can take the same number of steps.
        threshold = np.where(
            is_internal,
            np.where(is_categorical, 0.5, nodes["threshold"].to_numpy()),
            np.inf,
        )
        split_keys = (
            feature[is_internal] * len(nodes)
            + np.unique(threshold[is_internal], return_inverse=True)[1]
        )
        _, first_indices, split_no = np.unique(
            split_keys, return_index=True, return_inverse=True
        )
        return cls(
            n_trees=int(np.count_nonzero(nodes["level"].to_numpy() == 0)),
            depth=nodes["level"][-1].as_py(),
            tests=[key.split("=", 1) for key in feature_keys.dictionary.to_pylist()],
            feature=feature,
            threshold=threshold,
            left=np.where(is_internal, left, np.arange(len(nodes))),
            p_good=nodes["p_good"].to_numpy(),
            splits=np.flatnonzero(is_internal)[first_indices],
            split_no=split_no,
        )

    def sums(self, plots: Mapping[str, pa.Array], cuts: Sequence[Cut]) -> np.ndarray:
        """Sum the trees' predicted probabilities for each ``Cut`` and plot."""
        n_plots = len(next(iter(plots.values())))
        features = np.zeros((max(len(self.tests), 1), n_plots))
        for feature_no, (name, category) in enumerate(self.tests):
            values = pc.equal(plots[name], category) if category else plots[name]
            features[feature_no] = values.to_numpy(zero_copy_only=False)
        if (
            n_plots >= MIN_SET_PLOTS
            and all(max_depth is None for _, max_depth in cuts)
            and self._suit_sets()
        ):
            chunks = np.array_split(features, n_plots // MAX_BITSET_PLOTS + 1, axis=1)
            return np.hstack(
                [
                    self._sums_of_paths(self._paths(feature_chunk), cuts)
                    for feature_chunk in chunks
                ]
            )

        sums = np.empty((len(cuts), n_plots))
        chunk_size = max(PATHS_PER_BATCH // self.n_trees, 1)
        for start in range(0, n_plots, chunk_size):
            chunk = np.ascontiguousarray(features[:, start : start + chunk_size].T)
            plot_offsets = np.arange(0, chunk.size, chunk.shape[1])[:, None]
            levels = [np.tile(np.arange(self.n_trees), (len(chunk), 1))]
            for _ in range(self.depth):
                nodes = levels[-1]
                # All indices are valid; "wrap" is just NumPy's fastest bounds-handling mode.
                value_indices = self.feature.take(nodes, mode="wrap") + plot_offsets
                go_right = chunk.take(value_indices, mode="wrap") > self.threshold.take(
                    nodes, mode="wrap"
                )
                levels.append(self.left.take(nodes, mode="wrap") + go_right)
            for cut_no, (max_trees, max_depth) in enumerate(cuts):
                terminal_nodes = levels[
                    -1 if max_depth is None else min(max_depth, self.depth)
                ][:, :max_trees]
                sums[cut_no, start : start + chunk_size] = self.p_good.take(
                    terminal_nodes
                ).sum(axis=1)
        return sums

    def _inner_nodes(self) -> np.ndarray:
        return np.flatnonzero(self.left != np.arange(len(self.left)))

    def _suit_sets(self) -> bool:
        """Return whether the trees fit the bitset limits and no node is missing its parent or a child."""
        within_limits = (
            self.depth <= MAX_BITSET_DEPTH
            and self.n_trees <= MAX_BITSET_TREES
            and len(self.splits) <= MAX_BITSET_SPLITS
        )
        return within_limits and np.array_equal(
            self.left[self._inner_nodes()],
            np.arange(self.n_trees, len(self.left) - 1, 2),
        )

    def _paths(self, features: np.ndarray) -> np.ndarray:
        """Encode the decision path of each tree and plot as bits: 1 for right, 0 for left or once at a leaf."""
        n_plots = features.shape[1]
        split_masks = np.zeros((len(self.splits), (n_plots + 63) // 64), np.uint64)
        for bits, node in zip(
            split_masks.view(np.uint8)[:, : (n_plots + 7) // 8], self.splits
        ):
            bits[:] = np.packbits(features[self.feature[node]] > self.threshold[node])

        internal_nodes = self._inner_nodes()
        bounds = np.arange(self.n_trees + 1)
        levels = []
        for _ in range(self.depth):
            internal_bounds = np.searchsorted(internal_nodes, bounds)
            levels.append(
                zip(
                    bounds.tolist(),
                    internal_bounds.tolist(),
                    internal_bounds[1:].tolist(),
                )
            )
            bounds = self.n_trees + 2 * internal_bounds

        paths = np.empty((self.n_trees, n_plots), np.uint16)
        root_mask = ~np.zeros((1, split_masks.shape[1]), np.uint64)
        bit_planes = np.zeros((16, split_masks.shape[1]), np.uint64)
        for path, *tree_levels in zip(paths, *levels):
            node_masks = root_mask
            for bit_plane, (first_node, start, stop) in zip(
                bit_planes[: self.depth][::-1], tree_levels
            ):
                parent_masks = node_masks.take(
                    internal_nodes[start:stop] - first_node, axis=0
                )
                right_masks = split_masks.take(self.split_no[start:stop], axis=0)
                right_masks &= parent_masks
                node_masks = np.empty(
                    (2 * len(right_masks), right_masks.shape[1]), np.uint64
                )
                node_masks[1::2] = right_masks
                np.bitwise_xor(parent_masks, right_masks, out=node_masks[::2])
                np.bitwise_or.reduce(right_masks, out=bit_plane)
            low, high = (
                _bit_planes_to_bytes(planes)[:n_plots]
                for planes in (bit_planes[:8], bit_planes[8 : self.depth])
            )
            path[:] = high * np.uint16(256) + low
        return paths

    def _sums_of_paths(self, paths: np.ndarray, cuts: Sequence[Cut]) -> np.ndarray:
        leaves = np.arange(self.n_trees)
        for _ in range(self.depth):
            left = self.left[leaves]
            leaves = np.column_stack([left, left + (left != leaves)]).ravel()
        p_good = self.p_good[leaves]
        tree_offsets = np.arange(self.n_trees) << self.depth

        sums = np.empty((len(cuts), paths.shape[1]))
        chunk_size = max(PATHS_PER_BATCH // self.n_trees, 1)
        for start in range(0, paths.shape[1], chunk_size):
            leaf_probs = p_good.take(
                np.add(paths[:, start : start + chunk_size].T, tree_offsets, order="C"),
                mode="wrap",
            )
            for cut_no, (max_trees, _) in enumerate(cuts):
                sums[cut_no, start : start + chunk_size] = leaf_probs[
                    :, :max_trees
                ].sum(axis=1)
        return sums


def _bit_planes_to_bytes(planes: np.ndarray) -> np.ndarray:
    """Combine up to eight bit planes, least significant first, into one byte per position."""
    bits = (
        np.unpackbits(planes.view(np.uint8))
        .view(np.uint64)
        .reshape(len(planes), 8 * planes.shape[1])
    )
    return np.bitwise_or.reduce(
        bits << np.arange(len(planes), dtype=np.uint64)[:, None]
    ).view(np.uint8)
