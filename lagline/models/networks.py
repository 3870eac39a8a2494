"""Architectures, weight initialization and forward pass for the seven network families."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lagline.models import layers as ops
from lagline.models.layers import Layer
from lagline.models.settings import Settings

# The required activation function for each family.
ACTIVATIONS = {
    "lstm_model": "tanh",
    "bi_lstm_model": "tanh",
    "cnn_lstm_model": "tanh",
    "multi_lstm_model": "tanh",
    "temperature_lstm": "tanh",
    "temperature_cnn": "relu",
    "mlp": "relu",
}
HOURLY_FAMILIES = tuple(ACTIVATIONS)[:4]

# Samples per forward pass: large enough to saturate the SIMD units, small enough to fit in CPU cache.
SLAB_SIZE = 256

# Initialize ReLU outputs above zero, near a typical scaled count.
_RELU_OUTPUT_BIAS = 0.2


class Network(NamedTuple):
    """A neural network of a given family that takes input windows of ``obs`` steps."""

    family: str
    obs: int
    layers: Sequence[Layer]

    @classmethod
    def from_arrow(cls, family: str, obs: int, layers: pa.ListScalar) -> Network:
        """Deserialize a network from the ``layers`` column of a stored model."""
        parsed_layers = []
        for layer in layers.values:
            b = layer["b"].values.to_numpy()
            w, u = (
                (
                    layer[name].values.flatten().to_numpy()
                    if layer[name].is_valid
                    else b[:0]
                )
                for name in "wu"
            )
            parsed_layers.append(
                Layer(
                    layer["kind"].as_py(),
                    w.reshape(-1, len(b)),
                    u.reshape(-1, len(b)),
                    b,
                )
            )
        return cls(family, obs, parsed_layers)

    def stored_layers(self) -> list[dict]:
        """Serialize the weights for the ``layers`` column of a stored model."""
        return [
            {
                "kind": layer.kind,
                "w": layer.w.tolist(),
                "u": layer.u.tolist() or None,
                "b": layer.b.tolist(),
            }
            for layer in self.layers
        ]

    def stages(
        self,
        n_features: int,
        dropout_rate: float = 0.0,
        rng: np.random.Generator | None = None,
    ) -> list[Callable]:
        """Return the :mod:`layers` stages that map input windows to outputs (class scores for ``mlp``)."""
        first_dense, *_, output = (partial(ops.dense, layer) for layer in self.layers)
        second_dense = partial(ops.dense, self.layers[1])
        dropout = partial(ops.dropout, dropout_rate, rng)
        # Scoring needs only one layer's states at a time, so buffers are cached only during training.
        recurrent = [
            ops.lazy_stage(
                ops.lstm, layer, layer is not self.layers[0], keep=bool(layer.grad)
            )
            for layer in self.layers
            if layer.kind in ("lstm", "lstm_back")
        ]
        preprocessing = []
        match self.family:
            case "mlp":
                return [
                    ops.flatten,
                    first_dense,
                    ops.relu,
                    second_dense,
                    ops.relu,
                    output,
                ]
            case "temperature_lstm":
                return [
                    *recurrent,
                    ops.last_step,
                    dropout,
                    second_dense,
                    ops.tanh,
                    output,
                ]
            case "temperature_cnn":
                return [ops.lazy_stage(ops.pooled_filters, *self.layers[:2]), output]
            case "cnn_lstm_model":
                preprocessing, recurrent[0] = [ops.paired_halves], partial(
                    ops.pooled_lstm, *self.layers[:2]
                )
            case "bi_lstm_model":
                pairs = zip(recurrent[::2], recurrent[1::2])
                recurrent = [
                    partial(ops.both_ways, fwd, rev, rev is recurrent[-1])
                    for fwd, rev in pairs
                ]
        stacked = [stage for layer in recurrent[:-1] for stage in (layer, dropout)]
        return [
            *preprocessing,
            *stacked,
            recurrent[-1],
            ops.last_step,
            dropout,
            output,
            ops.relu_output,
        ]

    def inputs(self, steps: np.ndarray) -> np.ndarray:
        """Select the leading columns of ``steps`` that this network uses as input features."""
        if self.family in HOURLY_FAMILIES:
            return np.ascontiguousarray(steps[:, : len(self.layers[0].w)])
        return steps

    def windows(self, steps: np.ndarray, end_indices: np.ndarray) -> np.ndarray:
        """Gather the windows of ``steps`` ending at ``end_indices``, as (step, feature, sample) with optional lanes."""
        steps, row_bytes = np.ascontiguousarray(steps), steps.shape[1] * steps.itemsize
        # View each window as a single void element, so it is copied in one block rather than step by step.
        all_windows = np.ndarray(
            len(steps) - self.obs + 1,
            f"V{self.obs * row_bytes}",
            steps,
            0,
            (row_bytes,),
        )
        selected = all_windows[end_indices.ravel() - (self.obs - 1)]
        sample_major = np.ndarray(
            (*end_indices.shape, self.obs, steps.shape[1]), steps.dtype, selected
        )
        return sample_major.transpose(-2, *range(end_indices.ndim - 1), -1, -3)


def forward(stages: Sequence[Callable], x: np.ndarray) -> np.ndarray:
    """Run the forward pass on a slab of windows and return the outputs as (output, sample)."""
    for stage in stages:
        x = stage(x)[0]
    return x


def get_layer_shapes(
    settings: Settings, n_features: int
) -> list[tuple[str, int, int, int]]:
    """Return (kind, rows of ``w``, rows of ``u``, columns) for each layer of a new network."""
    units, family = settings.neurons, settings.family
    if (settings.f_activation, settings.optm) != (ACTIVATIONS.get(family), "adam"):
        raise ValueError(
            f"networks are trained with adam, and these activations by family: {ACTIVATIONS}"
        )

    def lstm_shapes(
        input_sizes: Sequence[int], kinds: Sequence[str] = ("lstm",)
    ) -> list:
        return [
            (kind, rows, units, 4 * units) for rows in input_sizes for kind in kinds
        ]

    def dense_shapes(*widths: int) -> list:
        return [
            ("dense", rows, 0, columns)
            for rows, columns in zip(widths, (*widths[1:], settings.outputs))
        ]

    middle = [units] * settings.middle_layers
    match family:
        case "lstm_model" | "multi_lstm_model":
            return lstm_shapes(
                [1 if family == "lstm_model" else n_features, *middle, units]
            ) + dense_shapes(units)
        case "bi_lstm_model":
            return lstm_shapes(
                [1, *(2 * n for n in middle), 2 * units], ("lstm", "lstm_back")
            ) + dense_shapes(2 * units)
        case "cnn_lstm_model":
            if settings.obs % 2 or settings.obs < 4:
                raise ValueError(
                    "cnn_lstm_model pools pairs of steps in two halves; obs must be even and at least 4"
                )
            pooled_size = settings.filters * (settings.obs // 4)
            return [
                ("conv", 1, 0, settings.filters),
                *lstm_shapes([pooled_size, *middle]),
                *dense_shapes(units),
            ]
        case "temperature_lstm":
            return lstm_shapes([n_features]) + dense_shapes(units, units)
        case "temperature_cnn":
            if units % 2 or settings.kernel_size > settings.obs:
                raise ValueError(
                    "temperature_cnn needs an even number of filters, no wider than the window"
                )
            pooled_size = (settings.obs - settings.kernel_size + 1) * units // 2
            return [
                ("conv", settings.kernel_size * n_features, 0, units),
                *dense_shapes(pooled_size, units),
            ]
    return dense_shapes(settings.obs * n_features, units, 2 * units)


def initialize_weights(settings: Settings, n_features: int) -> np.ndarray:
    """Return a flat vector of Glorot-uniform input weights, orthogonal recurrent weights and unit forget-gate biases."""
    rng = np.random.default_rng(settings.seed)
    parts = []
    for _, rows, units, columns in get_layer_shapes(settings, n_features):
        limit = np.sqrt(6 / (rows + columns))
        q, r = np.linalg.qr(rng.standard_normal((columns, units)))
        bias = np.zeros(columns)
        bias[units : 2 * units] = 1
        parts += [
            rng.uniform(-limit, limit, rows * columns),
            (q * np.sign(r.diagonal())).T,
            bias,
        ]
    if settings.family in HOURLY_FAMILIES:
        parts[-1] += _RELU_OUTPUT_BIAS
    return np.concatenate(parts, axis=None).astype(np.float32)


def build_network(
    settings: Settings,
    n_features: int,
    weights: np.ndarray,
    gradient: np.ndarray | None = None,
) -> Network:
    """Build a network whose layers are views into each lane's flat ``weights`` and, for training, ``gradient``."""
    layers, start = [], 0
    for kind, rows, units, columns in get_layer_shapes(settings, n_features):
        stop = start + (rows + units + 1) * columns
        layer = None
        for vector in (weights,) if gradient is None else (gradient, weights):
            block = vector[..., start:stop].reshape(*vector.shape[:-1], -1, columns)
            layer = Layer(
                kind,
                block[..., :rows, :],
                block[..., rows:-1, :],
                block[..., -1, :],
                layer,
            )
        layers.append(layer)
        start = stop
    return Network(settings.family, settings.obs, layers)
