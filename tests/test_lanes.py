"""Tests for vectorized training: passes run in lockstep and share layer calls without affecting each other."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from lagline.models import layers, training
from lagline.models.networks import forward
from lagline.models.settings import TEMPERATURE_CNN, TEMPERATURE_LSTM
from lagline.models.shard import Learner, ShardPass, Shard, train_all
from tests import plain


def segment(n_samples, n_features=6, outputs=1):
    """Build one segment of synthetic random data with every sample in the training set."""
    rng = np.random.default_rng(n_samples)
    samples = [
        {"y": labels, "roles": [0]}
        for labels in rng.random((n_samples, outputs)).tolist()
    ]
    return {"x": rng.random((n_samples + 11, n_features)).tolist(), "samples": samples}


@pytest.mark.parametrize(
    ("settings", "n_features"),
    [
        (TEMPERATURE_CNN, 6),
        (replace(TEMPERATURE_CNN, outputs=5, shuffle=True, warm_up_steps=5), 1),
        (TEMPERATURE_LSTM, 6),
        (replace(TEMPERATURE_LSTM, neurons=8, amnesia=0.2), 6),
    ],
)
def test_vectorized_passes_of_any_length_match_individual_training(
    settings, n_features
):
    shards = [
        Shard(pa.Table.from_pylist([segment(n, n_features, settings.outputs)]))
        for n in (25, 3, 60, 48, 59, 1)
    ]
    initial_learners = [
        shard.train(Learner.fresh(settings, n_features), 0)[0] for shard in shards
    ]
    shards[-1].roles = shards[-1].roles + 1
    passes = list(map(ShardPass, shards, initial_learners, range(len(shards))))
    for (shard, initial_learner, shard_no), (learner, score) in zip(
        passes, train_all(passes, 0), strict=True
    ):
        expected_learner, expected_score = shard.train(initial_learner, 0, shard_no)
        assert (learner.steps, score) == (expected_learner.steps, expected_score)
        np.testing.assert_array_equal(learner.state, expected_learner.state)


def test_cnn_passes_share_activation_calls(monkeypatch):
    monkeypatch.setattr(layers, "relu", relu := Mock(wraps=layers.relu))
    train_all(
        [
            ShardPass(
                Shard(pa.Table.from_pylist([segment(60)])),
                Learner.fresh(TEMPERATURE_CNN, 6),
            )
        ]
        * 20,
        0,
    )
    assert relu.call_count == 5


def test_lstm_passes_share_activation_calls(monkeypatch):
    monkeypatch.setattr(layers, "tanh", tanh := Mock(wraps=layers.tanh))
    train_all(
        [
            ShardPass(
                Shard(pa.Table.from_pylist([segment(60)])),
                Learner.fresh(TEMPERATURE_LSTM, 6),
            )
        ]
        * 8,
        0,
    )
    assert tanh.call_count == 5


def test_univariate_convolution_reads_correct_windows():
    network = Learner.fresh(TEMPERATURE_CNN, 1).network()
    steps = np.random.default_rng(0).random((60, 1))
    end_indices = np.array([20, 40, 30, 50, 25])
    windows = np.stack([steps[end - 11 : end + 1] for end in end_indices])
    expected = plain.outputs("temperature_cnn", network.stored_layers(), windows)
    np.testing.assert_allclose(
        forward(network.stages(1), network.windows(steps, end_indices)).T,
        expected,
        atol=1e-13,
    )


@pytest.mark.parametrize(
    ("newest", "n_runs"), [(range(20, 32), 19), ([*range(20, 31), 50], 96), ([20], 8)]
)
def test_patches_shared_by_consecutive_windows_are_convolved_once(
    monkeypatch, newest, n_runs
):
    monkeypatch.setattr(layers, "relu", relu := Mock(wraps=layers.relu))
    network = Learner.fresh(TEMPERATURE_CNN, 6).network()
    steps = np.random.default_rng(0).random((60, 6))
    windows = np.stack([steps[end - 11 : end + 1] for end in newest])
    actual = forward(network.stages(6), network.windows(steps, np.array(newest))).T
    np.testing.assert_allclose(
        actual,
        plain.outputs("temperature_cnn", network.stored_layers(), windows),
        atol=1e-13,
    )
    assert relu.call_args.args[0].size == n_runs * TEMPERATURE_CNN.neurons


def test_single_series_pass_is_unaffected_by_multi_series_pass():
    shards = [
        Shard(pa.Table.from_pylist(list(map(segment, sizes))))
        for sizes in ([60], [7, 23, 30])
    ]
    initial_learner = Learner.fresh(TEMPERATURE_CNN, 6)
    for shard, (learner, _) in zip(
        shards,
        train_all([ShardPass(shard, initial_learner) for shard in shards], 0),
        strict=True,
    ):
        np.testing.assert_array_equal(
            learner.state, shard.train(initial_learner, 0)[0].state
        )


def test_only_multi_series_pass_convolves_every_patch(monkeypatch):
    monkeypatch.setattr(layers, "relu", relu := Mock(wraps=layers.relu))
    shards = [
        Shard(pa.Table.from_pylist(list(map(segment, sizes))))
        for sizes in [[12]] * 7 + [[5, 7]]
    ]
    train_all(
        [ShardPass(shard, Learner.fresh(TEMPERATURE_CNN, 6)) for shard in shards], 0
    )
    assert (
        sum(call.args[0].size for call in relu.call_args_list)
        == (8 * 19 + 96) * TEMPERATURE_CNN.neurons
    )


def test_series_in_same_task_train_together_including_null_and_nan_keys(
    spark, monkeypatch
):
    sizes = {None: 13, float("nan"): 14, **{float(key): key for key in range(15, 115)}}
    rows = [
        (key, segment_no, *segment(n).values())
        for key, n in sizes.items()
        for segment_no in (1, 0)
    ]
    samples_type = "array<struct<y: array<double>, roles: array<tinyint>>>"
    segments_df = spark.createDataFrame(
        rows,
        f"key double, segment_no int, x array<array<double>>, samples {samples_type}",
    )
    call_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        training, "train_all", lambda *args: call_count.add(1) or train_all(*args)
    )
    models = training.fit_per_series(
        segments_df, ["key"], replace(TEMPERATURE_CNN, epochs=1), 6
    ).collect()
    assert sorted((str(row.key), row.n_train) for row in models) == sorted(
        (str(k), 2 * n) for k, n in sizes.items()
    )
    assert 0 < call_count.value <= training.get_task_count(spark)
