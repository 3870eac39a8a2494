"""Tests for the numerical code run inside a task: parameter counts, outputs, gradients and the optimizer."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lagline.models import settings as presets
from lagline.models.networks import build_network, forward, initialize_weights
from lagline.models.shard import Learner, Score, Shard
from tests import plain

MODEL_FAMILY_CASES = [
    (presets.STACKED_LSTM, 1, 11_621),
    (presets.BIDIRECTIONAL_LSTM, 1, 32_841),
    (presets.CNN_LSTM, 1, 110_789),
    (replace(presets.CNN_LSTM, obs=50), 1, 69_829),
    (presets.COVARIATE_LSTM, 2, 11_701),
    (presets.TEMPERATURE_LSTM, 6, 22_401),
    (presets.TEMPERATURE_CNN, 6, 1553),
    (presets.PERCEPTRON, 64, 1914),
]
parametrize_model_families = pytest.mark.parametrize(
    ("settings", "n_features", "n_weights"),
    MODEL_FAMILY_CASES,
    ids=[settings.family for settings, _, _ in MODEL_FAMILY_CASES],
)


def make_shard(windows, labels) -> Shard:
    samples = [[{"y": float(label), "roles": [0]}] for label in labels]
    return Shard(pa.table({"x": np.asarray(windows).tolist(), "samples": samples}))


@parametrize_model_families
def test_initialized_networks_have_documented_parameter_counts(
    settings, n_features, n_weights
):
    assert len(initialize_weights(settings, n_features)) == n_weights


@parametrize_model_families
def test_forward_pass_matches_reference_implementation(settings, n_features, n_weights):
    rng = np.random.default_rng(0)
    network = build_network(
        settings,
        n_features,
        initialize_weights(settings, n_features) + rng.normal(0, 0.02, n_weights),
    )
    windows = rng.random((7, settings.obs, n_features))
    actual = forward(network.stages(n_features), windows.transpose(1, 2, 0).copy()).T
    assert actual.std() > 0
    np.testing.assert_allclose(
        actual,
        plain.outputs(settings.family, network.stored_layers(), windows),
        atol=1e-13,
    )


@parametrize_model_families
def test_gradients_match_finite_differences(settings, n_features, n_weights):
    small_settings = replace(
        settings,
        obs=min(settings.obs, 8),
        neurons=4,
        filters=3,
        middle_layers=1,
        amnesia=0.25,
    )
    rng = np.random.default_rng(1)
    weights = initialize_weights(small_settings, n_features).astype(float)
    weights += rng.normal(0.03, 0.05, len(weights))
    windows = rng.random((small_settings.obs, n_features, 5))
    output_grad = rng.normal(size=(small_settings.outputs, 5))

    def build_stages(params, gradient=None):
        network = build_network(small_settings, n_features, params, gradient)
        return network.stages(
            n_features, small_settings.amnesia, np.random.default_rng(2)
        )

    gradient = np.zeros_like(weights)
    x = windows
    tape = []
    for stage in build_stages(weights, gradient):
        x, backward = stage(x)
        tape.append(backward)
    upstream_grad = output_grad
    for backward in reversed(tape):
        upstream_grad = backward(upstream_grad)

    diffs = [
        forward(build_stages(weights + delta), windows)
        - forward(build_stages(weights - delta), windows)
        for delta in np.eye(len(weights)) * 1e-6
    ]
    assert np.count_nonzero(gradient) > len(gradient) / 3
    np.testing.assert_allclose(
        gradient, [np.sum(diff * output_grad) / 2e-6 for diff in diffs], atol=1e-7
    )


def test_cnn_lstm_training_does_not_materialize_unpooled_or_inactive_filters():
    settings = presets.CNN_LSTM
    weights = initialize_weights(presets.CNN_LSTM, 1).astype(float)
    x = windows = np.random.default_rng(0).random((settings.obs, 1, 256))
    stages = build_network(settings, 1, weights, np.zeros_like(weights)).stages(1)
    tracemalloc.start()
    for stage in stages:
        x = stage(x)[0]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < windows.nbytes * settings.filters
    stored_layers = build_network(settings, 1, weights).stored_layers()
    np.testing.assert_allclose(
        x.T,
        plain.outputs(settings.family, stored_layers, windows.transpose(2, 0, 1)),
        atol=1e-13,
    )


def test_gradients_are_exact_for_positive_negative_and_inactive_filters():
    settings = replace(presets.CNN_LSTM, obs=10, neurons=3, filters=6)
    rng = np.random.default_rng(0)
    weights = initialize_weights(settings, 1).astype(float)
    windows = rng.uniform(-1, 1, (10, 1, 9))
    weights[:6], weights[6:12] = (0.5, -0.5, 0.5, -0.5, 0.5, -0.5), (
        -0.6,
        -0.6,
        -0.1,
        -0.1,
        0.6,
        0.6,
    )
    gradient = np.zeros_like(weights)
    x = windows
    tape = []
    for stage in build_network(settings, 1, weights, gradient).stages(1):
        x, backward = stage(x)
        tape.append(backward)
    upstream_grad = np.ones_like(x)
    for backward in reversed(tape):
        upstream_grad = backward(upstream_grad)

    def sum_outputs(params):
        return forward(build_network(settings, 1, params).stages(1), windows).sum()

    diffs = [
        sum_outputs(weights + delta) - sum_outputs(weights - delta)
        for delta in np.eye(len(weights)) * 1e-6
    ]
    assert list(gradient[:6] != 0) == [False, False, True, True, True, True]
    np.testing.assert_allclose(gradient, np.divide(diffs, 2e-6), atol=1e-7)


@pytest.mark.parametrize("loss", presets.LOSSES)
def test_epoch_matches_reference_adam_for_configured_loss(loss):
    n_outputs = 3 if loss == "cross_entropy" else 1
    settings = replace(
        presets.PERCEPTRON,
        neurons=2,
        outputs=n_outputs,
        loss=loss,
        batch_size=300,
        shuffle=False,
    )
    rng = np.random.default_rng(3)
    windows = rng.normal(size=(700, 1, 2)).astype(np.float32)
    labels = rng.integers(0, 3, 700)
    initial_learner = Learner.fresh(settings, 2)
    initial_learner.state[0] += 0.1

    def batch_loss(weights, batch):
        scores = plain.outputs(
            "mlp", build_network(settings, 2, weights).stored_layers(), windows[batch]
        )
        if loss == "cross_entropy":
            return np.mean(
                np.log(np.exp(scores).sum(axis=1))
                - scores[np.arange(len(scores)), labels[batch]]
            )
        return np.mean((scores[:, 0] - labels[batch]) ** 2) ** (
            0.5 if loss == "rmse" else 1
        )

    weights, first_moment, second_moment = initial_learner.state.astype(float)
    for step, batch in enumerate((slice(0, 300), slice(300, 600), slice(600, 700)), 1):
        deltas = np.eye(len(weights)) * 1e-7
        gradient = (
            np.array(
                [
                    batch_loss(weights + d, batch) - batch_loss(weights - d, batch)
                    for d in deltas
                ]
            )
            / 2e-7
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights = weights - 0.001 * np.sqrt(1 - 0.999**step) / (
            1 - 0.9**step
        ) * first_moment / (np.sqrt(second_moment) + 1e-7)

    trained_learner, score = make_shard(windows, labels).train(initial_learner, role=0)
    assert (
        trained_learner.steps,
        trained_learner.after_epoch(score).epoch,
        score.n,
    ) == (3, 1, 700)
    np.testing.assert_allclose(trained_learner.state[0], weights, atol=1e-6)


def test_training_recovers_from_dead_relu_output():
    settings = replace(
        presets.STACKED_LSTM, obs=4, middle_layers=0, neurons=4, batch_size=10
    )
    windows = np.random.default_rng(0).random((3000, 4, 1))
    learner = Learner.fresh(settings, 1)
    shard, learner.state[0, -1] = make_shard(windows, windows[:, -1, 0]), -1
    assert shard.measure(learner, 0).loss == pytest.approx(np.mean(windows[:, -1] ** 2))
    assert shard.measure(shard.train(learner, 0)[0], 0).loss < np.var(windows)


def test_training_stops_after_configured_epochs_regardless_of_loss_and_steps():
    learner = replace(Learner.fresh(presets.CNN_LSTM, 1), steps=10**9)
    for _ in range(10):
        assert not learner.finished
        learner = learner.after_epoch(Score(1, 1.0, 1.0))
    assert learner.finished


def test_run_name_formats_dropout_rate_as_plain_decimal():
    assert (
        presets.STACKED_LSTM.run_name
        == "lstm_model/obs_80_ml_2_n_20_f_tanh_am_0.2_opt_adam_ep_10_bs_1000"
    )
    assert "_am_0.00001_" in replace(presets.STACKED_LSTM, amnesia=1e-5).run_name
    assert "_am_0.0_" in replace(presets.STACKED_LSTM, amnesia=0).run_name


@pytest.mark.parametrize(
    "change",
    [{"obs": 7}, {"optm": "lbfgs"}, {"family": "gru"}, {"amnesia": 1.0}, {"epochs": 0}],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        Learner.fresh(replace(presets.CNN_LSTM, **change), 1)
