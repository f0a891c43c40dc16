"""An n-gram model shard, stored as a trie with Elias-Fano encoded levels. Runs on executors.

Each level stores its n-grams in sorted order. ``pointers`` holds the offset of each parent node's
first child. ``words`` holds each n-gram's last word id plus the last value before its sibling group.
This makes the whole level a monotonic sequence, so a child can be found by a successor search
relative to its context.

Probabilities are smoothed by interpolated absolute discounting, with the three discounts of Chen and
Goodman: ``P(w | context) = share(context, w) + backoff(context) * P(w | shorter context)``. The
discounted probability (``share``) and the backoff weight are both quantized to 8 bits on a log scale.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from sillon.llm import elias_fano
from sillon.llm.arrays import lengths_to_offsets, run_start_mask
from sillon.sources.task_files import AtomicFileWriter, open_file

QUANTIZATION_LEVELS = 256


def save_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays to an uncompressed, single-row Arrow file."""
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with AtomicFileWriter(path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays`` as views of the memory-mapped file."""
    batch = pa.ipc.open_file(open_file(path)).get_batch(0)
    return {
        name: column.values.to_numpy()
        for name, column in zip(batch.column_names, batch.columns)
    }


def build_levels(
    ngrams: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per level, the parents and word ids of the sorted nodes, and each n-gram's node index.

    Each column of ``ngrams`` is one n-gram.
    """
    node = np.zeros(ngrams.shape[1], np.int64)
    for words in ngrams:
        bits = int(words.max()).bit_length()
        keys, node = _unique_with_inverse(node << bits | words)
        yield keys >> bits, keys & (2**bits - 1), node


def build(
    ngrams: np.ndarray, counts: np.ndarray, first_word_counts: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Build a trie from n-grams and their counts. Duplicates are allowed, and word id 0 pads short n-grams.

    ``first_word_counts`` holds the corpus-wide count of each distinct first word in sorted order, since
    a frequent word's n-grams span multiple shards. Returns the trie's arrays and this shard's
    contribution to the backoff weights of those words.
    """
    arrays = {}
    context_counts = first_word_counts
    backoffs = []
    for depth, (parent, word, node) in enumerate(build_levels(ngrams)):
        pointers = lengths_to_offsets(np.bincount(parent))
        bases = lengths_to_offsets(word[pointers[1:] - 1])
        arrays[f"pointers{depth}"] = elias_fano.encode(pointers)
        arrays[f"words{depth}"] = elias_fano.encode(np.append(0, bases[parent] + word))
        if depth:
            node_counts = np.bincount(node, counts).astype(np.int64)
            discounts = _estimate_discounts(node_counts[word > 0])[
                np.minimum(node_counts, 3) - 1
            ]
            backoffs.append(np.bincount(parent, discounts) / context_counts)
            arrays |= _quantize(
                f"share{depth}", (node_counts - discounts) / context_counts[parent]
            )
            arrays |= _quantize(f"backoff{depth - 1}", backoffs[-1])
            context_counts = node_counts
    return arrays, backoffs[0]


def lookup_ngrams(
    arrays: Mapping[str, np.ndarray], ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discounted probability and context backoff weight for each n-gram word after the first.

    An unseen n-gram has a discounted probability of 0, and an unseen context has a backoff weight of 1.
    """
    discounted_probs = np.zeros((len(ngrams) - 1, ngrams.shape[1]), np.float32)
    backoffs = np.ones_like(discounted_probs)
    positions = np.zeros(1, np.int64)
    for depth, (parent, word, node) in enumerate(build_levels(ngrams)):
        positions = _find_children(arrays, depth, positions, parent, word)
        if depth:
            discounted_probs[depth - 1] = _dequantize(
                arrays, f"share{depth}", positions, 0
            )[node]
        if depth < len(backoffs):
            backoffs[depth] = _dequantize(arrays, f"backoff{depth}", positions, 1)[node]
    return discounted_probs, backoffs


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    bits = (len(keys) - 1).bit_length()
    if int(keys.max()).bit_length() + bits > 64:
        return np.unique(keys, return_inverse=True)
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = (keys << bits | np.arange(len(keys))).view(np.uint64)
    packed.sort()
    order = (packed & (2**bits - 1)).view(np.int64)
    packed >>= bits
    starts = np.flatnonzero(run_start_mask(packed))
    inverse = np.empty(len(keys), np.int64)
    increments = np.zeros(len(keys), np.int32)
    increments[starts[1:]] = 1
    inverse[order] = increments.cumsum(dtype=np.int32)
    return packed[starts].view(np.int64), inverse


def _find_children(
    arrays: Mapping[str, np.ndarray],
    depth: int,
    contexts: np.ndarray,
    parent: np.ndarray,
    word: np.ndarray,
) -> np.ndarray:
    """Return each word's position under ``contexts[parent]``. As in ``contexts``, -1 means not found."""
    pointers, words = (
        elias_fano.EliasFanoSequence(arrays[f"{name}{depth}"])
        for name in ("pointers", "words")
    )
    has_context = contexts >= 0
    base, stop = np.zeros((2, len(contexts)), np.int64)
    start, stop[has_context] = pointers.pairs(contexts[has_context])
    base[has_context] = words[start]

    query_indices = np.flatnonzero(has_context[parent] & (word > 0))
    successors, is_match = words.successor(
        base[parent[query_indices]] + word[query_indices]
    )
    positions = np.full(len(word), -1)
    positions[query_indices] = np.where(
        is_match & (successors <= stop[parent[query_indices]]), successors - 1, -1
    )
    return positions


def _estimate_discounts(counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams seen one to four times."""
    count_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[1:5] + 1
    k = np.arange(1, 4)
    estimates = (
        k
        - (k + 1)
        * count_of_counts[0]
        / (count_of_counts[0] + 2 * count_of_counts[1])
        * count_of_counts[1:]
        / count_of_counts[:-1]
    )
    return np.clip(estimates, 0.1, k - 0.02)


def _quantize(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """Quantize values into equal-width bins on a log scale. Each code maps to the mean of its bin."""
    logs = np.log(values)
    codes = np.rint(
        (logs - logs.min()) / (np.ptp(logs) or 1) * (QUANTIZATION_LEVELS - 1)
    ).astype(np.uint8)
    return {
        name: codes,
        f"{name}_values": np.bincount(codes, values)
        / np.maximum(np.bincount(codes), 1),
    }


def _dequantize(
    arrays: Mapping[str, np.ndarray], name: str, positions: np.ndarray, default: float
) -> np.ndarray:
    return np.where(
        positions >= 0, arrays[f"{name}_values"][arrays[name][positions]], default
    )
