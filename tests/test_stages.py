"""Test buffer reuse in network stages: later batches allocate little memory and are unaffected by earlier ones."""

import tracemalloc

import numpy as np
import pytest

from lagline.models import settings as presets
from lagline.models.networks import build_network, initialize_weights
from tests.test_networks import parametrize_model_families


def make_forward_backward_fn(settings, n_features):
    """Build a new network and return a function that runs a forward and backward pass on input windows.

    The function returns the outputs concatenated with the gradient of their sum with respect to the weights.
    """
    weights = initialize_weights(settings, n_features)
    gradient = np.zeros_like(weights)
    stages = build_network(settings, n_features, weights, gradient).stages(n_features)

    def forward_backward(x):
        gradient[:], tape = 0, []
        for stage in stages:
            x, backward = stage(x)
            tape.append(backward)
        upstream_grad = np.ones_like(x)
        for backward in reversed(tape):
            upstream_grad = backward(upstream_grad)
        return np.append(x, gradient)

    return forward_backward


def measure_peak_floats_per_sample(settings, n_features):
    forward_backward = make_forward_backward_fn(settings, n_features)
    windows = np.random.default_rng(0).random(
        (settings.obs, n_features, 256), np.float32
    )
    forward_backward(windows)
    tracemalloc.start()
    forward_backward(windows)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak_bytes / windows[0, 0].nbytes


@parametrize_model_families
def test_reused_buffers_do_not_leak_state_between_batches(
    settings, n_features, n_weights
):
    rng = np.random.default_rng(0)
    reused_fn = make_forward_backward_fn(settings, n_features)
    for batch_size in (12, 12, 5, 1, 1, 12):
        windows = rng.random((settings.obs, n_features, batch_size), np.float32)
        np.testing.assert_array_equal(
            reused_fn(windows), make_forward_backward_fn(settings, n_features)(windows)
        )


def test_cnn_reuses_feature_map_buffers():
    settings = presets.TEMPERATURE_CNN
    feature_map_size = (settings.obs - settings.kernel_size + 1) * settings.neurons
    assert measure_peak_floats_per_sample(settings, 6) < 2 * feature_map_size


@pytest.mark.parametrize(
    ("settings", "n_features"),
    [
        (presets.TEMPERATURE_LSTM, 6),
        (presets.STACKED_LSTM, 1),
        (presets.COVARIATE_LSTM, 2),
    ],
)
def test_lstms_reuse_state_and_gate_buffers(settings, n_features):
    assert (
        measure_peak_floats_per_sample(settings, n_features)
        < settings.obs * settings.neurons
    )
