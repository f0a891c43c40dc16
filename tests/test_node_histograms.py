"""Check that tree node histograms match direct per-node counts while scanning only a fraction of the rows."""

import numpy as np
import pytest

from sillon.operators import node_histograms
from sillon.operators.node_histograms import (
    HistogramCounter,
    deflate,
    decompress_counts,
    nodes_to_count,
)
from sillon.operators.split_counts import (
    NODE_DTYPE,
    OPEN,
    Block,
    SplitSearch,
    replace_nodes,
)


@pytest.mark.parametrize("widths", [(3, 40, 1, 32, 32, 2), (2, 1500, 256)], ids=str)
@pytest.mark.parametrize("bootstrap", [True, False])
def test_sibling_histogram_subtraction_matches_direct_counts(widths, bootstrap):
    rng, n_rows = np.random.default_rng(0), 10_003
    bins = rng.integers(widths, size=(n_rows, len(widths))).T
    labels = rng.random(n_rows) < (bins[0] + bins[1] % 3) / 4
    row_seeds = rng.integers(2**32, size=n_rows, dtype=np.uint32)
    block = Block(
        (2 * bins + labels).astype(np.min_scalar_type(2 * max(widths))), row_seeds
    )
    candidate_splits = [
        (column, column, low, low + 1 if column == 1 else width)
        for column, width in enumerate(widths)
        for low in range(1, width)
    ]
    search = SplitSearch(
        np.array(widths),
        *np.array(candidate_splits).T,
        len(widths),
        2,
        7,
        bootstrap,
        seed=42,
    )
    sample_weights, counter, histograms_by_node = (
        search.draw(7, block),
        HistogramCounter(search, block),
        {},
    )

    tree = np.array(
        [(7, 1, OPEN, sample_weights.sum(), sample_weights[labels].sum())], NODE_DTYPE
    )
    while len(open_nodes := tree[tree["test"] == OPEN]):
        node_ids = nodes_to_count(tree)
        histograms = counter.count(tree, node_ids)
        assert (
            len(tree) == 1
            or 2 * histograms[:, :, : widths[0]].sum() <= sample_weights.sum()
        )
        histograms_by_node |= zip(node_ids, histograms)
        histograms_by_node |= {
            node ^ 1: histograms_by_node[node // 2] - histograms_by_node[node]
            for node in node_ids
            if node > 1
        }
        counts = search.count_from(
            open_nodes,
            np.array([histograms_by_node[node] for node in open_nodes["node"]]),
        )
        assert np.array_equal(counts, search.count(tree, block)[1])
        tree = replace_nodes(tree, OPEN, search.split(open_nodes, counts))
    assert tree["node"].max() >= 2**7


@pytest.mark.parametrize("largest", [0, 255, 256, 2**16, 2**40])
def test_count_compression_round_trips_at_any_magnitude(largest):
    counts = np.array([[0, largest, largest // 3], [largest // 2, 0, 0]])
    assert np.array_equal(decompress_counts(deflate(counts), 2, 3), counts)


def test_row_indices_for_many_nodes_are_extracted_in_one_batch(monkeypatch):
    rng = np.random.default_rng(0)
    depth = 10
    n_rows = 70_001
    bins = rng.integers(2, size=(depth, n_rows))
    labels = rng.integers(2, size=n_rows)
    block = Block(
        (2 * bins + labels).astype(np.uint8),
        rng.integers(2**32, size=n_rows, dtype=np.uint32),
    )
    candidate_splits = np.array([(column, column, 1, 2) for column in range(depth)])
    search = SplitSearch(
        np.full(depth, 2),
        *candidate_splits.T,
        depth,
        depth,
        depth + 1,
        bootstrap=True,
        seed=42,
    )
    tree = np.array(
        [(7, node, node.bit_length() - 1, 2, 1) for node in range(1, 2 << depth)],
        NODE_DTYPE,
    )
    tree["test"][tree["test"] == depth] = OPEN
    calls = []
    original_listed = node_histograms._listed
    monkeypatch.setattr(
        node_histograms,
        "_listed",
        lambda bits: calls.append(bits) or original_listed(bits),
    )

    expected = np.zeros((2**depth, 2, 2 * depth), int)
    leaf_indices = 2 ** np.arange(depth)[::-1] @ bins
    for column in range(depth):
        np.add.at(
            expected,
            (leaf_indices, labels, 2 * column + bins[column]),
            search.draw(7, block),
        )
    assert np.array_equal(
        HistogramCounter(search, block).count(tree, nodes_to_count(tree)), expected[::2]
    )
    assert len(calls) == 1
