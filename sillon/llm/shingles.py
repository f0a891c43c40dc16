"""Weighted word-shingle sets and their exact Jaccard similarity. Runs on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sillon.llm.arrays import (
    GOLDEN_GAMMA,
    expand_counts,
    tokenize_lowercase,
    lengths_to_offsets,
    run_start_mask,
)


class WeightedSets(NamedTuple):
    """Non-empty weighted sets stored as flat arrays with offsets, each set sorted by element."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def shingle_counts(texts: pa.Array, width: int) -> WeightedSets:
    """Count each text's hashed shingles. A text under ``width`` words, even an empty one, is one shingle."""
    words = tokenize_lowercase(texts)
    hashes = np.append(words.hashes[words.codes], np.uint64(0))
    counts = np.maximum(np.diff(words.offsets) - width + 1, 1)
    text_idx, position = expand_counts(counts)
    first_word = words.offsets[text_idx] + position
    text_end = words.offsets[text_idx + 1]
    shingles = np.zeros(len(text_idx), np.uint64)
    for step in range(width):
        shingles = (
            shingles * GOLDEN_GAMMA
            + hashes[np.where(first_word + step < text_end, first_word + step, -1)]
        )

    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    return WeightedSets(
        shingles[starts],
        np.diff(starts, append=len(shingles)),
        np.searchsorted(starts, offsets),
    )


def weighted_jaccard(sets: WeightedSets, left: int, right: int) -> float:
    """Return the exact weighted Jaccard similarity of the sets at indices ``left`` and ``right``."""
    left_slice, right_slice = (slice(*sets.offsets[i : i + 2]) for i in (left, right))
    positions = np.searchsorted(
        sets.elements[right_slice][:-1], sets.elements[left_slice]
    )
    in_both = sets.elements[right_slice][positions] == sets.elements[left_slice]
    intersection = (
        np.minimum(sets.weights[left_slice], sets.weights[right_slice][positions])
        @ in_both
    )
    return intersection / (
        sets.weights[left_slice].sum() + sets.weights[right_slice].sum() - intersection
    )


def find_spanning_edges(
    sets: WeightedSets, components: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between components with a pair of sets of similarity >= ``threshold``.

    A set's intersection weight is bounded by the weight of its elements that also occur in another
    component. This bound prunes most pairs, including those that only share boilerplate.
    """
    unique_elements, element_ids = np.unique(sets.elements, return_inverse=True)
    entry_components = np.repeat(components, np.diff(sets.offsets))
    ref_components = np.empty(len(unique_elements), np.int64)
    ref_components[element_ids] = entry_components
    is_shared = (
        np.bincount(element_ids, entry_components != ref_components[element_ids])[
            element_ids
        ]
        > 0
    )
    totals, shared_totals = (
        np.add.reduceat(sets.weights * mask, sets.offsets[:-1])
        for mask in (1, is_shared)
    )
    element_ids = element_ids[is_shared]
    weights = sets.weights[is_shared]
    offsets = lengths_to_offsets(is_shared)[sets.offsets]

    component_ids, labels, sizes = np.unique(
        components, return_inverse=True, return_counts=True
    )
    query_weights = np.zeros(len(unique_elements), weights.dtype)
    unvisited = np.ones(len(labels), bool)
    for query in np.flatnonzero(labels != sizes.argmax()):
        unvisited[query] = False
        max_intersection = np.minimum(shared_totals[query], shared_totals)
        may_match = (
            max_intersection / (totals[query] + totals - max_intersection) >= threshold
        )
        candidates = np.flatnonzero(may_match & unvisited & (labels != labels[query]))
        candidate_idx, position = expand_counts(
            offsets[candidates + 1] - offsets[candidates]
        )
        query_slice = slice(offsets[query], offsets[query + 1])
        entry_idx = offsets[candidates][candidate_idx] + position
        query_weights[element_ids[query_slice]] = weights[query_slice]
        intersection = np.bincount(
            candidate_idx,
            np.minimum(query_weights[element_ids[entry_idx]], weights[entry_idx]),
            len(candidates),
        )
        query_weights[element_ids[query_slice]] = 0
        for matched_label in np.unique(
            labels[
                candidates[
                    intersection / (totals[query] + totals[candidates] - intersection)
                    >= threshold
                ]
            ]
        ):
            yield component_ids[labels[query]], component_ids[matched_label]
            labels[labels == matched_label] = labels[query]
