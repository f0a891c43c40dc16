"""Compare logistic regression fitted by Newton's method with MLlib on the same data."""

import tracemalloc

import numpy as np

from sillon.domain import LABEL
from sillon.operators import learners, logistic_fit
from sillon.operators.learners import HoldOut
from sillon.sources.tables import read_harvests
from tests.builders import make_harvests, write_tables
from tests.solvers import fit_logistic_newton


def predict_probabilities(data, model):
    return (
        learners.predict(data, model)
        .toArrow()
        .sort_by("row_id")["probability"]
        .to_numpy()
    )


def test_newton_solver_converges_within_twelve_iterations(
    spark, awkward_dir, monkeypatch
):
    data = HoldOut.for_training(read_harvests(spark, awkward_dir))
    with monkeypatch.context() as patch:
        patch.setattr(learners, "LOGISTIC_ITERATIONS", 12)
        newton_fit = learners.fit_logistic(data)
    monkeypatch.setattr(logistic_fit, "MAX_FEATURES", 0)
    mllib_fit = learners.fit_logistic(data)
    assert newton_fit.model is None and mllib_fit.model is not None
    np.testing.assert_allclose(newton_fit.influences, mllib_fit.influences, atol=1e-4)
    np.testing.assert_allclose(
        predict_probabilities(data, newton_fit),
        predict_probabilities(data, mllib_fit),
        atol=1e-4,
    )

    rows = data.side("train").toArrow().sort_by("row_id")
    entries = data.encoder.matrix(data.side("train"), "row_id").toArrow()
    scaled = np.zeros((len(rows), len(data.encoder.features)))
    scaled[
        np.searchsorted(rows["row_id"], entries["row_id"]),
        entries["feature_no"].to_numpy(),
    ] = entries["logistic_value"]
    _, optimum = fit_logistic_newton(scaled, rows[LABEL].to_numpy())
    assert np.abs(newton_fit.influences - optimum).max() < min(
        1e-8, np.abs(mllib_fit.influences - optimum).max()
    )


def test_newton_solver_backtracks_when_step_overshoots(spark, tmp_path, monkeypatch):
    rows = [{"bonne_recolte": 0, "altitude_m": 3000.0}] * 5 + [
        {"bonne_recolte": 1, "altitude_m": 900.0}
    ] * 995
    data = HoldOut.for_training(
        read_harvests(spark, write_tables(tmp_path, harvests=make_harvests(rows)))
    )
    newton_fit = learners.fit_logistic(data)
    monkeypatch.setattr(logistic_fit, "MAX_FEATURES", 0)
    np.testing.assert_allclose(
        predict_probabilities(data, newton_fit),
        predict_probabilities(data, learners.fit_logistic(data)),
        atol=1e-4,
    )


def test_loss_gradient_and_hessian_are_exact_without_dense_one_hot_matrix(
    spark, tmp_path, monkeypatch
):
    rows = [
        {
            "bonne_recolte": i % 3 % 2,
            "province": f"P{i % 199}",
            "culture": f"C{i % 31}",
            "nb_menages": i % 50,
        }
        for i in range(10_000)
    ]
    data = HoldOut.for_training(
        read_harvests(spark, write_tables(tmp_path, harvests=make_harvests(rows)))
    )
    examples = data.logistic_examples().collect()
    features = np.array([np.r_[1, example.features.toArray()] for example in examples])
    weights = np.random.default_rng(0).normal(0, 0.3, features.shape[1])
    probabilities = 1 / (1 + np.exp(-features @ weights))
    labels = np.array([example.label for example in examples])

    blocks_df = logistic_fit.pack_example_blocks(data.packed, data.encoder)
    udfs, original_map = [], blocks_df.mapInArrow
    monkeypatch.setattr(
        blocks_df,
        "mapInArrow",
        lambda func, schema: udfs.append(func) or original_map(func, schema),
    )
    loss, gradient, hessian = logistic_fit._make_loss_function(blocks_df, data.encoder)(
        weights
    )
    np.testing.assert_allclose(
        loss,
        -np.log(np.where(labels, probabilities, 1 - probabilities)).sum(),
        rtol=1e-12,
    )
    np.testing.assert_allclose(gradient, (probabilities - labels) @ features, atol=1e-9)
    np.testing.assert_allclose(
        hessian,
        features.T * (probabilities * (1 - probabilities)) @ features,
        atol=1e-9,
    )

    batches = blocks_df.toArrow().to_batches()
    tracemalloc.start()
    list(udfs[0](batches))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < features.nbytes / 2
