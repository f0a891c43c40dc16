"""DartMinHash signatures of weighted sets (Christiani, 2020). Runs on executors.

For each element, a hash-seeded Poisson process generates points ("darts") in the weight-rank plane,
identical across all sets. A dart hits a set if it lies below the set's weight for that element.
Each dart maps to one signature coordinate, which keeps its lowest-rank hit. Two sets collide
on a coordinate with a probability equal to their weighted Jaccard similarity.

Only darts below a rank limit are generated, so ``k`` coordinates cost about ``n + k log k``
hashes for ``n`` elements, compared with ``n * k`` for classic MinHash.
"""

import math

import numpy as np

from sillon.llm.arrays import GOLDEN_GAMMA, expand_counts, splitmix64
from sillon.llm.shingles import WeightedSets

# Poisson(1) lookup table: the number of darts in a unit area, indexed by the top 16 bits of its hash.
_POISSON = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(12)]),
    np.arange(2**16) + 0.5,
)


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return one row of ``num_hashes`` 64-bit hashes per set. Weights may be any positive numbers."""
    min_ranks = np.full((len(sets.offsets) - 1, num_hashes), np.inf)
    # The initial rank limit yields enough darts to fill every coordinate with probability about 7/8.
    rank_limits = (
        num_hashes
        * (math.log(num_hashes) + 2)
        / np.add.reduceat(sets.weights, sets.offsets[:-1])
    )
    pending_sets = np.arange(len(min_ranks))
    while len(pending_sets):
        pending_idx, offset_in_set = expand_counts(np.diff(sets.offsets)[pending_sets])
        set_idx = pending_sets[pending_idx]
        flat_idx = sets.offsets[set_idx] + offset_in_set
        element_idx, rank, random_bits = _generate_darts(
            sets.elements[flat_idx], sets.weights[flat_idx], rank_limits[set_idx]
        )
        np.minimum.at(
            min_ranks.ravel(),
            set_idx[element_idx] * num_hashes + (random_bits * num_hashes >> 32),
            rank,
        )
        pending_sets = pending_sets[np.isinf(min_ranks[pending_sets]).any(axis=1)]
        rank_limits *= 2
    return splitmix64(min_ranks.view(np.uint64))


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and 32 random bits of each dart below its element's weight and rank limit.

    Region ``r`` of an element spans the weights from ``2^r - 1`` to ``2^(r + 1) - 1``. It is split along
    the rank axis into unit-area strips. A strip's hash determines the number and positions of its darts.
    """
    element_idx, level = expand_counts(np.ceil(np.log2(weights + 1.0)).astype(np.int64))
    width = 2.0**level
    seeds = splitmix64(splitmix64(elements[element_idx]) + level.view(np.uint64))
    weight_fraction = (weights[element_idx] + 1 - width) / width
    scaled_limit = rank_limits[element_idx] * width

    region, strip = expand_counts(np.ceil(scaled_limit).astype(np.int64))
    seeds = splitmix64(seeds[region] + strip.view(np.uint64) * GOLDEN_GAMMA)
    strip_idx, dart_idx = expand_counts(_POISSON[(seeds >> 48).view(np.int64)])
    rank_hash = splitmix64(seeds[strip_idx] + dart_idx.view(np.uint64) * GOLDEN_GAMMA)
    region = region[strip_idx]
    scaled_rank = strip[strip_idx] + (rank_hash >> 11).view(np.int64) * 2.0**-53

    weight_hash = splitmix64(rank_hash)
    hits = np.flatnonzero(
        (scaled_rank < scaled_limit[region])
        & ((weight_hash >> 32).view(np.int64) * 2.0**-32 < weight_fraction[region])
    )
    region = region[hits]
    return (
        element_idx[region],
        scaled_rank[hits] / width[region],
        (weight_hash[hits] & 0xFFFFFFFF).view(np.int64),
    )
