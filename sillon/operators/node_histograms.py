"""Build tree node histograms of one task's rows, by label and input code. Runs on executors.

Uses histogram subtraction: a node's histogram is its parent's minus its sibling's, so only the smaller
sibling is counted. Rows are routed down the tree as bitsets. Only those that reach a counted node are
converted to row indices, in a single array regardless of the number of nodes.
"""

import math
from collections.abc import Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa

from sillon.operators.split_counts import OPEN, Block, SplitSearch

# Maximum code combinations per bundle of inputs. Counting costs one addition per row and bundle.
MAX_BUNDLE_CODES = 1024
# Minimum average rows per node for large bundles to be worth the cost of unbundling.
LARGE_NODE_ROWS = 4096
SMALL_BUNDLE_CODES = 128
# Maximum number of split tests whose matching-row bitsets are cached across trees.
MAX_CACHED_TESTS = 512
# Small enough for a batch to fit in the CPU cache.
ROWS_AT_ONCE = 32_768


class HistogramCounter:
    """Computes node histograms for a block of rows, reusing its preprocessing across trees."""

    def __init__(self, search: SplitSearch, block: Block) -> None:
        self._search, self._block = search, block
        self._meeting = lru_cache(MAX_CACHED_TESTS)(
            partial(_matching_rows_bitset, search, block)
        )
        self._bundled = lru_cache(partial(_BundledCodes, search.widths, block))
        self._everyone = np.packbits(np.ones(len(block.tickets), bool))

    def count(self, tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Count the tree's training rows by node, label and code, concatenating all inputs along the code axis."""
        row_indices, node_index_bytes = self._route(tree, nodes.tolist())
        bundled = self._bundled(
            MAX_BUNDLE_CODES
            if len(row_indices) >= LARGE_NODE_ROWS * len(nodes)
            else SMALL_BUNDLE_CODES
        )
        counts = np.zeros(len(nodes) * bundled.n_cells, np.int32)
        for start in range(0, len(row_indices), ROWS_AT_ONCE):
            rows = row_indices[start : start + ROWS_AT_ONCE]
            sample_weights = self._search.draw(tree["tree_no"][0], self._block, rows)
            (sampled,) = (sample_weights > 0).nonzero()
            rows = rows.take(sampled, mode="wrap")
            sample_weights = sample_weights.take(sampled, mode="wrap").astype(np.int32)
            node_offsets = np.zeros_like(rows)
            for byte_index, byte_values in enumerate(node_index_bytes):
                node_offsets += byte_values.take(rows, mode="wrap") * (
                    bundled.n_cells << 8 * byte_index
                )
            for bins in bundled.cells:
                np.add.at(
                    counts,
                    np.add(node_offsets, bins.take(rows, mode="wrap"), out=sampled),
                    sample_weights,
                )
        return bundled.by_input(counts.reshape(len(nodes), -1))

    def _route(
        self, tree: np.ndarray, nodes: Sequence[int]
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the indices of rows reaching these leaves, and every row's index into ``nodes`` as byte arrays."""
        tests = dict(zip(tree["node"].tolist(), tree["test"].tolist()))
        node_indices = {node: i for i, node in enumerate(nodes)}
        path_nodes = {
            node >> shift for node in nodes for shift in range(node.bit_length())
        }
        selected_bits, *bit_planes = np.zeros(
            (1 + (len(nodes) - 1).bit_length(), len(self._everyone)), np.uint8
        )
        stack = [(1, self._everyone.copy())]
        while stack:
            node, bits = stack.pop()
            if node in node_indices:
                selected_bits |= bits
                for bit_index, plane in enumerate(bit_planes):
                    if node_indices[node] >> bit_index & 1:
                        plane |= bits
                continue
            matching_bits = bits & self._meeting(tests[node])
            if 2 * node in path_nodes:
                stack.append((2 * node, np.bitwise_xor(bits, matching_bits, out=bits)))
            if 2 * node + 1 in path_nodes:
                stack.append((2 * node + 1, matching_bits))
        return _listed(selected_bits), [
            _bit_planes_to_bytes(bit_planes[start : start + 8])
            for start in range(0, len(bit_planes), 8)
        ]


class _BundledCodes:
    """Each row's histogram bin in each bundle of at most ``size`` combinations. A node has ``n_cells`` bins."""

    def __init__(self, cardinalities: np.ndarray, block: Block, size: int) -> None:
        self._widths = cardinalities
        self._bundles = _bundles(cardinalities.tolist(), size)
        *self._starts, self.n_cells = np.cumsum(
            [0, *(2 * cardinalities[bundle].prod() for bundle in self._bundles)]
        )
        self.cells = np.empty(
            (len(self._bundles), len(block.tickets)), np.min_scalar_type(self.n_cells)
        )
        for bins, bundle, offset in zip(self.cells, self._bundles, self._starts):
            bins[:] = block.codes[0] & 1
            for column in bundle:
                bins *= int(cardinalities[column])
                bins += block.codes[column] >> 1
            bins += int(offset)

    def by_input(self, counts: np.ndarray) -> np.ndarray:
        """Marginalise joint counts by node and bin into counts by node, label and code."""
        marginals = {}
        for bundle, joint in zip(self._bundles, np.hsplit(counts, self._starts[1:])):
            for column in bundle[:-1]:
                joint = joint.reshape(len(counts), 2, self._widths[column], -1)
                marginals[column], joint = np.einsum("nlcr->nlc", joint), np.einsum(
                    "nlcr->nlr", joint
                )
            marginals[bundle[-1]] = joint.reshape(len(counts), 2, -1)
        return np.concatenate(
            [marginals[column] for column in sorted(marginals)], axis=2
        )


def nodes_to_count(tree: np.ndarray) -> np.ndarray:
    """Return the smaller node of each sibling pair with an open node, or the root of an unsplit tree."""
    if len(tree) == 1:
        return tree["node"]
    siblings = tree[1:].reshape(-1, 2)
    siblings = siblings[(siblings["test"] == OPEN).any(axis=1)]
    return siblings["node"][:, 0] + siblings["n_samples"].argmin(axis=1)


def deflate(counts: np.ndarray) -> bytes:
    """Compress counts for a shuffle, with a one-byte header giving their item size."""
    downcast = counts.astype(np.min_scalar_type(counts.max()))
    return bytes([downcast.itemsize]) + pa.compress(
        downcast.tobytes(), "zstd", asbytes=True
    )


def decompress_counts(compressed: bytes, *shape: int) -> np.ndarray:
    """Restore the counts compressed by ``deflate``."""
    decompressed = pa.decompress(
        compressed[1:], math.prod(shape) * compressed[0], "zstd"
    )
    return (
        np.frombuffer(decompressed, f"u{compressed[0]}").astype(np.int64).reshape(shape)
    )


def _bundles(cardinalities: Sequence[int], size: int) -> list[list[int]]:
    """Greedily pack inputs into bundles of at most ``size`` combinations, each ordered by ascending cardinality."""
    bundles: list[list[int]] = []
    for column in sorted(
        range(len(cardinalities)), key=cardinalities.__getitem__, reverse=True
    ):
        for bundle in bundles:
            if math.prod(cardinalities[i] for i in [column, *bundle]) <= size:
                bundle.insert(0, column)
                break
        else:
            bundles.append([column])
    return bundles


def _matching_rows_bitset(search: SplitSearch, block: Block, test: int) -> np.ndarray:
    low = 2 * int(search.low[test])
    high = 2 * int(search.high[test])
    # Codes are unsigned, so values below the range wrap around and fail the upper bound check.
    return np.packbits(block.codes[search.column[test]] - low < high - low)


def _listed(bits: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits."""
    return np.unpackbits(bits).view(bool).nonzero()[0]


def _bit_planes_to_bytes(bit_planes: Sequence[np.ndarray]) -> np.ndarray:
    """Combine up to eight bit planes, least significant first, into one byte per position."""
    byte_values = np.unpackbits(bit_planes[-1])
    for plane in bit_planes[-2::-1]:
        byte_values += byte_values
        byte_values |= np.unpackbits(plane)
    return byte_values
