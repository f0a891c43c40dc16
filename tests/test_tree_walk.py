"""Bitset tree traversal must give the same results as row-by-row traversal."""

import numpy as np
import pyarrow as pa
import pytest

from sillon.operators import tree_walk


def random_forest(rng, n_trees, max_depth):
    nodes = []
    stack = [(tree_no, "") for tree_no in range(n_trees)]
    while stack:
        tree_no, path = stack.pop()
        is_leaf = len(path) == max_depth or rng.random() < 0.15
        column, category = [("rain", ""), ("heat", ""), ("crop", "rice")][
            rng.integers(3)
        ]
        split = {
            "colonne": column,
            "category": category,
            "threshold": float(rng.integers(20)),
        }
        nodes.append(
            {
                "tree_no": tree_no,
                "node_path": path,
                "is_leaf": is_leaf,
                "p_good": rng.random(),
                **split,
            }
        )
        if not is_leaf:
            stack += (tree_no, path + "L"), (tree_no, path + "R")
    return tree_walk.Trees.from_nodes(pa.Table.from_pylist(nodes))


@pytest.mark.parametrize("depth", [0, 1, 10])
def test_bitset_sums_exactly_match_row_by_row_sums(depth, monkeypatch):
    rng = np.random.default_rng(depth)
    trees = random_forest(rng, 30, depth)
    n_plots = tree_walk.MAX_BITSET_PLOTS + 77
    plots = {
        name: pa.array(rng.choice([*range(20), np.nan, np.inf], n_plots))
        for name in ("rain", "heat")
    }
    plots["crop"] = pa.array(rng.choice(["rice", "beans"], n_plots))
    cutoffs = [(None, None), (0, None), (11, None)]
    assert trees._suit_sets()
    bitset_sums = trees.sums(plots, cutoffs)
    monkeypatch.setattr(tree_walk, "MIN_SET_PLOTS", n_plots + 1)
    np.testing.assert_array_equal(bitset_sums, trees.sums(plots, cutoffs))
