"""Task-level training and evaluation: run mini-batch Adam over shards of samples, or score a model on them.

For small batches, NumPy call overhead far exceeds the arithmetic. Independent passes are therefore vectorized:
each is one lane of a stacked array, and ends with the same weights as it would if trained separately.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lagline.models.networks import (
    SLAB_SIZE,
    Network,
    build_network,
    forward,
    initialize_weights,
)
from lagline.models.settings import Settings

# Adam's decay rates and its guard against division by zero (Kingma and Ba 2015).
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-7

# Maximum number of passes vectorized together, and a cap on their combined weight count so they stay in cache.
MAX_LANES = 32
_LANE_WEIGHTS = 180_000
_LANE_FAMILIES = ("temperature_cnn", "temperature_lstm")

# At or above this many multiplications per sample, a pass far outweighs task startup and reading its shard.
_COSTLY_PRODUCT_THRESHOLD = 500_000
# These model families apply nearly all of their weights at every time step of a window.
_STACKED_FAMILIES = ("lstm_model", "bi_lstm_model", "multi_lstm_model")


class Score(NamedTuple):
    """Metrics stored as sums over ``n`` samples, so they can be added across shards."""

    n: float = 0.0
    loss_sum: float = 0.0
    miss_sum: float = 0.0

    @property
    def loss(self) -> float | None:
        """The mean squared error of a forecaster, or the cross-entropy of a classifier."""
        return self.loss_sum / self.n if self.n else None

    @property
    def rmse(self) -> float | None:
        return self.loss**0.5 if self.n else None

    @property
    def mae(self) -> float | None:
        return self.miss_sum / self.n if self.n else None

    @property
    def accuracy(self) -> float | None:
        return (self.n - self.miss_sum) / self.n if self.n else None


@dataclass(frozen=True, eq=False)
class Learner:
    """A network's weights, optimizer state and progress: everything needed to resume training.

    Attributes:
        state: Three rows: the weights, and Adam's first and second moment estimates.
        fold: Index of the entry in each sample's roles that applies to this learner.
        steps: Number of optimizer steps taken.
        history: Training score of each completed epoch.
    """

    settings: Settings
    n_features: int
    state: np.ndarray
    fold: int = 0
    steps: int = 0
    history: tuple[Score, ...] = ()

    @classmethod
    def fresh(cls, settings: Settings, n_features: int, fold: int = 0) -> Learner:
        weights = initialize_weights(settings, n_features)
        return cls(
            settings, n_features, np.stack([weights, 0 * weights, 0 * weights]), fold
        )

    @property
    def epoch(self) -> int:
        return len(self.history)

    @property
    def finished(self) -> bool:
        return self.epoch >= self.settings.epochs

    @property
    def feature_sizes(self) -> np.ndarray:
        """The divisor used to scale each feature during training."""
        return np.array(
            [1] + [self.settings.covariate_size] * (self.n_features - 1), np.float32
        )

    @property
    def lanes(self) -> int:
        """The number of passes that can be vectorized together. Dropout masks are sampled one pass at a time."""
        settings = self.settings
        if (
            settings.family not in _LANE_FAMILIES
            or settings.amnesia
            or not 1 < settings.batch_size < SLAB_SIZE
        ):
            return 1
        return max(1, min(MAX_LANES, _LANE_WEIGHTS // self.state.shape[1]))

    @property
    def costly(self) -> bool:
        """Whether a pass over a single shard is expensive enough to justify its own task."""
        return (
            self.settings.family in _STACKED_FAMILIES
            and self.settings.obs * self.state.shape[1] >= _COSTLY_PRODUCT_THRESHOLD
        )

    def network(self) -> Network:
        """Build a double-precision network that accepts unscaled features, for scoring or storage."""
        network = build_network(
            self.settings, self.n_features, self.state[0].astype(np.float64)
        )
        input_weights = network.layers[0].w
        input_weights /= np.resize(self.feature_sizes, len(input_weights))[:, None]
        return network

    def warm_started(self, fold: int) -> Learner:
        """Return a learner for another fold with these weights, a reset optimizer and an empty history."""
        state = self.state.copy()
        state[1:] = 0
        return Learner(self.settings, self.n_features, state, fold)

    def after_epoch(self, train_score: Score) -> Learner:
        """Return a copy with an epoch's training score appended to the history."""
        return replace(self, history=(*self.history, train_score))


def unpack_steps(
    x: pa.Array, sample_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments' time steps as one matrix, and the row index at which each sample's window ends."""
    lengths = x.value_lengths().to_numpy()
    steps = x.flatten().flatten().to_numpy().reshape(lengths.sum(), -1)
    return steps, np.arange(sample_counts.sum()) + np.repeat(
        np.cumsum(lengths - sample_counts), sample_counts
    )


class Shard:
    """In-memory segments whose samples have one or more labels in ``y`` and one role code per fold in ``roles``.

    A learner reads the first ``n_features`` features and the leading labels, one per output.
    """

    def __init__(self, segments: pa.Table):
        samples = segments["samples"].combine_chunks()
        steps, self.newest = unpack_steps(
            segments["x"].combine_chunks(), samples.value_lengths().to_numpy()
        )
        self.steps = steps.astype(np.float32)
        labels = samples.flatten().field("y")
        labels = labels.flatten() if pa.types.is_list(labels.type) else labels
        self.labels = labels.to_numpy().astype(np.float32).reshape(len(self.newest), -1)
        self.roles = (
            samples.flatten()
            .field("roles")
            .flatten()
            .to_numpy()
            .reshape(len(self.labels), -1)
        )

    def chosen(self, learner: Learner, role: int) -> np.ndarray:
        """Return the indexes of the samples with the given role in the learner's fold."""
        return np.flatnonzero(self.roles[:, learner.fold] == role)

    def features(self, learner: Learner) -> np.ndarray:
        """Return the scaled feature matrix that the learner trains on."""
        return self.steps[:, : learner.n_features] / learner.feature_sizes

    def measure(self, learner: Learner, role: int) -> Score:
        """Evaluate the learner on the samples with the given role, with dropout disabled."""
        network = build_network(learner.settings, learner.n_features, learner.state[0])
        stages = network.stages(learner.n_features)
        inputs = network.inputs(self.features(learner))
        sample_indexes = self.chosen(learner, role)
        metric_sums = np.zeros(2)
        for micro_batch in _split_indexes(sample_indexes, SLAB_SIZE):
            outputs = forward(stages, network.windows(inputs, self.newest[micro_batch]))
            metric_sums += _loss_and_gradient(
                learner.settings.loss, outputs, self.labels[micro_batch]
            )[1:]
        return Score(len(sample_indexes), *metric_sums.tolist())

    def train(
        self, learner: Learner, role: int, shard_no: int = 0
    ) -> tuple[Learner, Score]:
        """Train one pass over the samples with the given role. The RNG depends only on seed, fold, epoch and shard."""
        return train_all([ShardPass(self, learner, shard_no)], role)[0]


class ShardPass(NamedTuple):
    """A pending training pass of one learner over one shard."""

    shard: Shard
    learner: Learner
    shard_no: int = 0


def train_all(passes: Sequence[ShardPass], role: int) -> list[tuple[Learner, Score]]:
    """Return the :meth:`Shard.train` result for each pass, vectorizing those of equal shape and similar length."""
    sample_counts = [len(shard.chosen(learner, role)) for shard, learner, _ in passes]
    indexes_by_config, results = {}, {}
    for index in sorted(
        range(len(passes)), key=sample_counts.__getitem__, reverse=True
    ):
        learner = passes[index].learner
        indexes_by_config.setdefault((learner.settings, learner.n_features), []).append(
            index
        )
    for indexes in indexes_by_config.values():
        for group in np.array_split(
            indexes, math.ceil(len(indexes) / passes[indexes[0]].learner.lanes)
        ):
            results.update(
                zip(
                    group.tolist(),
                    _LaneGroup([passes[index] for index in group], role).train(),
                )
            )
    return [results[index] for index in range(len(passes))]


class _LaneGroup:
    """Vectorized passes with the same settings, longest first. ``order`` has one row of sample indexes per pass."""

    def __init__(self, passes: Sequence[ShardPass], role: int):
        shards, self.learners, _ = zip(*passes)
        self.settings, self.n_features = (
            self.learners[0].settings,
            self.learners[0].n_features,
        )
        self.features = np.concatenate(
            [shard.features(learner) for shard, learner, _ in passes]
        )
        self.labels = np.concatenate([shard.labels for shard in shards])
        step_offsets = np.cumsum([0, *(len(shard.steps) for shard in shards)])
        self.newest = np.concatenate(
            [shard.newest + offset for shard, offset in zip(shards, step_offsets)]
        )

        self.order = np.empty(
            (len(passes), max(len(shard.labels) for shard in shards)), np.intp
        )
        self.sizes, self.rngs, sample_offset = [], [], 0
        for row, (shard, learner, shard_no) in zip(self.order, passes):
            rng = np.random.Generator(
                np.random.SFC64(
                    [self.settings.seed, learner.fold, learner.epoch, shard_no]
                )
            )
            sample_indexes = shard.chosen(learner, role)
            if self.settings.shuffle:
                rng.shuffle(sample_indexes)
            row[: len(sample_indexes)] = sample_offset + sample_indexes
            sample_offset += len(shard.labels)
            self.sizes.append(len(sample_indexes))
            self.rngs.append(rng)

        self.state = np.stack([learner.state for learner in self.learners], axis=1)
        self.steps = np.array([learner.steps for learner in self.learners])
        self.sums = np.zeros((2, len(passes)))

    def train(self) -> list[tuple[Learner, Score]]:
        """Train all lanes until the shortest has no full batch left, finish that lane separately, and repeat."""
        n_processed = 0
        for lane, size in reversed(list(enumerate(self.sizes))):
            full_batches_end = size - size % self.settings.batch_size
            self._advance(slice(lane + 1) if lane else 0, n_processed, full_batches_end)
            self._advance(lane, full_batches_end, size)
            n_processed = full_batches_end
        scores = map(Score, self.sizes, *self.sums.tolist())
        return [
            (
                replace(
                    learner,
                    state=self.state[:, lane].copy(),
                    steps=int(self.steps[lane]),
                ),
                score,
            )
            for lane, (learner, score) in enumerate(zip(self.learners, scores))
        ]

    def _advance(self, lanes: slice | int, start: int, stop: int) -> None:
        """Train the given lanes on samples ``start`` to ``stop``. An integer index drops the lane axis."""
        if start == stop:
            return
        settings = self.settings
        weights, first_moment, second_moment = self.state[:, lanes]
        gradient, scratch = np.empty((2, *weights.shape), weights.dtype)
        network = build_network(settings, self.n_features, weights, gradient)
        stages = network.stages(
            self.n_features,
            settings.amnesia,
            self.rngs[lanes] if weights.ndim == 1 else None,
        )
        inputs = network.inputs(self.features)
        batches = _split_indexes(self.order[lanes, start:stop], settings.batch_size)
        step_nos = np.add.outer(np.arange(1, len(batches) + 1), self.steps[lanes])
        learning_rates = settings.learning_rate * np.minimum(
            step_nos / settings.warm_up_steps, 1
        )
        learning_rates *= np.sqrt(1 - BETA_2**step_nos) / (1 - BETA_1**step_nos)

        # Overwrite the gradient tape one stage at a time. Freeing it all at once would release its memory
        # to the OS after every micro-batch, and remapping it costs a third of the training time.
        tape = [None] * len(stages)
        loss_sum, error_sum = self.sums[:, lanes]
        for batch, learning_rate in zip(
            batches, learning_rates[..., None].astype(weights.dtype)
        ):
            gradient[:] = batch_loss = 0
            for micro_batch in _split_indexes(batch, SLAB_SIZE):
                x = network.windows(inputs, self.newest[micro_batch])
                for index, stage in enumerate(stages):
                    x, tape[index] = stage(x)
                dx, loss, error = _loss_and_gradient(
                    settings.loss, x, self.labels.take(micro_batch, axis=0)
                )
                for backward in reversed(tape):
                    dx = backward(dx)
                batch_loss = batch_loss + loss
                error_sum = error_sum + error
            loss_sum = loss_sum + batch_loss
            batch_size = batch.shape[-1]
            rmse_divisor = (
                2 * np.sqrt(batch_loss / batch_size) + EPSILON
                if settings.loss == "rmse"
                else 1
            )
            gradient *= np.asarray(1 / (batch_size * rmse_divisor), weights.dtype)[
                ..., None
            ]

            first_moment += np.multiply(
                np.subtract(gradient, first_moment, scratch), 1 - BETA_1, scratch
            )
            second_moment += np.multiply(
                np.subtract(np.square(gradient, scratch), second_moment, scratch),
                1 - BETA_2,
                scratch,
            )
            denominator = np.add(np.sqrt(second_moment, gradient), EPSILON, gradient)
            weights -= np.divide(
                np.multiply(learning_rate, first_moment, scratch), denominator, scratch
            )
        self.steps[lanes], self.sums[:, lanes] = step_nos[-1], (loss_sum, error_sum)


def _split_indexes(indexes: np.ndarray, size: int) -> list[np.ndarray]:
    return [
        indexes[..., start : start + size]
        for start in range(0, indexes.shape[-1], size)
    ]


def _loss_and_gradient(loss: str, outputs: np.ndarray, labels: np.ndarray) -> tuple:
    """Return the gradient of the total loss and, per lane, that loss and the absolute error sum or misclassified count."""
    if loss != "cross_entropy":
        *lane_shape, n_outputs, _ = outputs.shape
        errors = outputs - labels.swapaxes(-1, -2)[..., :n_outputs, :]
        scale = 1 / n_outputs
        flat = errors.reshape(*lane_shape, -1)
        squared_sum = (flat[..., None, :] @ flat[..., None])[..., 0, 0]
        abs_sum = np.add.reduce(np.abs(flat), axis=-1)
        return (
            2 * scale * errors,
            scale * squared_sum.astype(float),
            scale * abs_sum.astype(float),
        )
    target_index = labels[:, 0].astype(np.intp), np.arange(len(labels))
    log_probs = outputs - outputs.max(axis=0)
    log_probs -= np.log(np.exp(log_probs).sum(axis=0))
    gradient = np.exp(log_probs)
    gradient[target_index] -= 1
    return (
        gradient,
        -float(log_probs[target_index].sum()),
        float(np.count_nonzero(outputs.argmax(axis=0) != target_index[0])),
    )
