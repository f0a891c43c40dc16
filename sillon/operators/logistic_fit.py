"""Fit L2-regularised logistic regression with Newton's method, using one aggregation per iteration.

Each task sums the loss, gradient and Hessian over its training rows. The size of these aggregates depends
only on the number of features, and the fit converges in about eight iterations where a first-order
method takes a hundred.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sillon.domain import CATEGORICAL_COLUMNS, LABEL, NUMERIC_INPUTS
from sillon.operators.features import Encoder
from sillon.operators.packed_rows import PackedRows
from sillon.runtime import materialize

# The Hessian is quadratic in the number of features, and category codes must fit in a byte.
MAX_FEATURES = 256
# A relative increase in loss up to this value is treated as rounding error.
ROUNDING_TOLERANCE = 1e-12
BLOCK_ROWS = 10_000


def pack_example_blocks(train: PackedRows, encoder: Encoder) -> DataFrame:
    """Materialise the imputed rows as blocks of compressed ``numbers`` and label and category ``codes``."""
    to_arrays = encoder.array_maker()

    def pack_block(table: pa.Table) -> pa.RecordBatch:
        inputs = to_arrays(table)
        numeric_values = np.array([inputs[name] for name in NUMERIC_INPUTS])
        codes = np.array(
            [table[LABEL].to_numpy(), *(inputs[name] for name in CATEGORICAL_COLUMNS)],
            np.uint8,
        )
        compressed = pa.compress(numeric_values.tobytes(), "zstd", asbytes=True)
        return pa.record_batch([[compressed], [codes.tobytes()]], ["numbers", "codes"])

    return materialize(
        train.map(pack_block, "numbers BINARY, codes BINARY", BLOCK_ROWS)
    )


def fit_newton(
    blocks: DataFrame, encoder: Encoder, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Fit the model and return the intercept followed by the coefficients.

    Stops when the predicted decrease in loss falls below ``tolerance``, or after ``max_iterations``.
    """
    evaluate_loss = _make_loss_function(blocks, encoder)
    penalty = np.r_[0.0, np.ones(len(encoder.features))]
    weights = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    best_loss = math.inf
    weights[0] = math.log(encoder.n_good / (encoder.n_rows - encoder.n_good))
    for _ in range(max_iterations):
        candidate_weights = weights + step
        loss, gradient, hessian = evaluate_loss(candidate_weights)
        loss += penalty @ candidate_weights**2 / 2
        if not math.isfinite(loss):
            raise ValueError("The logistic model needs finite inputs.")
        if loss > best_loss * (1 + ROUNDING_TOLERANCE):
            step /= 2
            continue
        weights = candidate_weights
        best_loss = loss
        gradient = gradient + penalty * candidate_weights
        step = -np.linalg.solve(hessian + np.diag(penalty), gradient)
        if -gradient @ step / 2 < tolerance:
            return weights + step
    return weights


def _make_loss_function(
    blocks: DataFrame, encoder: Encoder
) -> Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]:
    """Return a function that computes the total log loss, gradient and Hessian for given weights.

    A row has one level per categorical column, so it is accumulated by index without one-hot encoding.
    """
    centers, scales = np.array(
        [encoder.scaling.get(name, (0.0, 1.0)) for name in NUMERIC_INPUTS]
    ).T[..., None]
    n_dense = 1 + len(centers)
    n_weights = 1 + len(encoder.features)
    # Each column's first level is the reference level: it has no feature, but keeps a slot during accumulation.
    *level_offsets, n_slots = np.cumsum(
        [n_dense, *(len(encoder.levels[name]) for name in CATEGORICAL_COLUMNS)]
    )
    weight_slots = np.delete(np.arange(n_slots), level_offsets)

    def evaluate_loss(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        padded_weights = np.zeros(n_slots)
        padded_weights[weight_slots] = weights

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loss = 0.0
            gradient = np.zeros(n_slots)
            upper = np.zeros((n_slots, n_slots))
            for batch in batches:
                for compressed, codes in zip(batch["numbers"], batch["codes"]):
                    labels, *level_codes = np.frombuffer(
                        codes.as_py(), np.uint8
                    ).reshape(1 + len(level_offsets), -1)
                    decompressed = pa.decompress(
                        compressed.as_py(), centers.nbytes * len(labels), "zstd"
                    )
                    dense = np.ones((n_dense, len(labels)))
                    np.subtract(
                        np.frombuffer(decompressed).reshape(len(centers), -1),
                        centers,
                        out=dense[1:],
                    )
                    dense[1:] /= scales
                    level_slots = list(map(np.add, level_codes, level_offsets))
                    log_odds = padded_weights[:n_dense] @ dense + sum(
                        map(padded_weights.take, level_slots)
                    )
                    softplus = np.logaddexp(0, log_odds)
                    errors, weighted = np.exp(
                        log_odds - softplus
                    ) - labels, dense * np.exp(log_odds - 2 * softplus)
                    loss += (softplus - labels * log_odds).sum()
                    gradient[:n_dense] += dense @ errors
                    upper[:n_dense, :n_dense] += weighted @ dense.T
                    for column_no, slots in enumerate(level_slots, 1):
                        gradient += np.bincount(slots, errors, n_slots)
                        upper[:n_dense] += [
                            np.bincount(slots, values, n_slots) for values in weighted
                        ]
                        for other_slots in level_slots[:column_no]:
                            upper += np.bincount(
                                other_slots * n_slots + slots, weighted[0], upper.size
                            ).reshape(upper.shape)
            hessian = np.triu(upper) + np.triu(upper, 1).T
            partial_sums = np.r_[
                loss,
                gradient[weight_slots],
                hessian[np.ix_(weight_slots, weight_slots)].ravel(),
            ]
            yield pa.record_batch(
                [np.arange(len(partial_sums)), partial_sums], ["place", "part"]
            )

        totals = (
            blocks.mapInArrow(aggregate_partition, "place LONG, part DOUBLE")
            .groupBy("place")
            .sum("part")
        )
        sums = totals.toArrow().sort_by("place")["sum(part)"].to_numpy()
        return (
            sums[0],
            sums[1 : 1 + n_weights],
            sums[1 + n_weights :].reshape(n_weights, n_weights),
        )

    return evaluate_loss
