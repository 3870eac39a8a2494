"""Model configuration: network family, layer sizes and training hyperparameters."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

import numpy as np

from lagline.functions.text import RUN_NAME_FORMAT

LOSSES = ("mse", "rmse", "cross_entropy")


@dataclass(frozen=True)
class Settings:
    """Network architecture and training hyperparameters. ``family`` and the next eight fields form the run name.

    Attributes:
        obs: Number of time steps in an input window.
        middle_layers: Number of LSTM layers added to an hourly family's minimum.
        neurons: Units per LSTM layer, filters in ``temperature_cnn``, or units in the first layer of ``mlp``.
        amnesia: Dropout rate after each LSTM layer.
        epochs: Number of full passes over the training samples. There is no early stopping.
        batch_size: Samples per weight update, within each shard.
        kernel_size: Convolution kernel width of ``temperature_cnn``, in time steps.
        filters: Number of convolution filters in ``cnn_lstm_model``.
        outputs: Outputs per sample: one forecast for each step ahead, or one score per class.
        warm_up_steps: Number of updates over which the learning rate ramps up to its full value.
        covariate_size: Typical magnitude of the features after the first. Their weights are rescaled by it during
            training, since inputs on very different scales slow convergence. A stored network takes unscaled values.
        shard_samples: Approximate maximum number of samples one task trains on before the weights are averaged.
        shards_per_wave: Maximum number of shards trained in parallel from the same weights. Higher values use more
            cores; lower values give more waves per epoch, and therefore more sequential updates.
    """

    family: str
    obs: int
    middle_layers: int = 0
    neurons: int = 16
    f_activation: str = "tanh"
    amnesia: float = 0.0
    optm: str = "adam"
    epochs: int = 10
    batch_size: int = 32

    kernel_size: int = 5
    filters: int = 64
    outputs: int = 1
    loss: str = "mse"
    learning_rate: float = 0.001
    warm_up_steps: int = 1
    covariate_size: float = 1.0
    shuffle: bool = True
    seed: int = 0
    shard_samples: int = 25_000
    shards_per_wave: int = 4096

    def __post_init__(self):
        if (
            min(
                self.obs,
                self.neurons,
                self.epochs,
                self.batch_size,
                self.shard_samples,
                self.shards_per_wave,
            )
            < 1
        ):
            raise ValueError(
                "obs, neurons, epochs, batch_size, shard_samples and shards_per_wave must be at least 1"
            )
        if not 0 <= self.amnesia < 1:
            raise ValueError("amnesia is a dropout rate, from 0 up to but excluding 1")
        if self.loss not in LOSSES:
            raise ValueError(f"loss must be one of {LOSSES}")

    @property
    def run_name(self) -> str:
        """The name under which a model with these settings is stored."""
        dropout_rate = np.format_float_positional(float(self.amnesia), trim="0")
        return RUN_NAME_FORMAT.format_map(asdict(self) | {"amnesia": dropout_rate})


# Shards train in parallel, so an epoch has fewer sequential updates than on a single machine. With large
# batches and few updates, a higher learning rate with warm-up compensates for this (Goyal et al. 2017).
STACKED_LSTM = Settings(
    "lstm_model",
    obs=80,
    middle_layers=2,
    neurons=20,
    amnesia=0.2,
    epochs=10,
    batch_size=1000,
    learning_rate=0.012,
    warm_up_steps=10,
)
BIDIRECTIONAL_LSTM = replace(STACKED_LSTM, family="bi_lstm_model", epochs=100)
CNN_LSTM = replace(STACKED_LSTM, family="cnn_lstm_model")
COVARIATE_LSTM = replace(STACKED_LSTM, family="multi_lstm_model")

TEMPERATURE_LSTM = Settings(
    "temperature_lstm",
    obs=12,
    neurons=64,
    epochs=25,
    batch_size=12,
    loss="rmse",
    covariate_size=20.0,
    shuffle=False,
)
TEMPERATURE_CNN = replace(
    TEMPERATURE_LSTM, family="temperature_cnn", neurons=16, f_activation="relu"
)

PERCEPTRON = Settings(
    "mlp", 1, f_activation="relu", epochs=6, outputs=10, loss="cross_entropy", seed=1234
)
