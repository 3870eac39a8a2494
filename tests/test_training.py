"""Test training jobs for model quality, written outputs and data leakage."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from lagline.models import training
from lagline.models.settings import (
    CNN_LSTM,
    STACKED_LSTM,
    TEMPERATURE_CNN,
    TEMPERATURE_LSTM,
)
from lagline.plans.classifier import training as images
from lagline.plans.hourly.scoring import compare_saved_models, score_saved_run
from lagline.plans.incidents.sql import INCIDENT_ETL
from lagline.plans.temperatures.samples import read_complete_months
from lagline.sources.model_store import ModelStore
from tests import awkward, plain
from tests.support import to_pandas, write_tables

SMALL_LSTM = replace(
    STACKED_LSTM, obs=8, middle_layers=0, neurons=4, batch_size=100, epochs=2
)


def compute_mean_baseline_rmse(data_dir):
    counts_by_series = (
        plain.table(data_dir, "hourly_counts")
        .sort_values("hour_start")
        .groupby("series_id")
        .n_incidents
    )
    return plain.rmse(
        [
            y.iloc[-50:] - y.iloc[:-50].mean()
            for _, y in counts_by_series
            if len(y) >= 130
        ]
    )


def get_expected_fold_sizes(data_dir):
    """Yield ``(zone, fold, n_train, n_validation, n_test)`` for each fold of each zone."""
    for zone, months in plain.complete_months(data_dir).items():
        n_samples = len(months) - 12
        for fold in range(3 * (n_samples >= 4)):
            n_train_val = n_samples - (3 - fold) * (n_samples // 4)
            yield zone, fold, 9 * n_train_val // 10, n_train_val - 9 * n_train_val // 10 - 1, n_samples // 4


def test_classifier_generalises_to_test_split(spark, data_root, tmp_path):
    predictions = to_pandas(
        images.train_classifier(spark, f"{data_root}/sf0.1", str(tmp_path))
    )
    n_samples = len(plain.table(f"{data_root}/sf0.1", "labeled_grids").dropna())
    n_test = math.ceil(33 * n_samples / 100)
    n_validation = (n_samples - n_test) // 10
    expected_split_sizes = {
        "train": n_samples - n_test - n_validation,
        "validation": n_validation,
        "test": n_test,
    }
    assert predictions.split.value_counts().to_dict() == expected_split_sizes
    accuracy = (predictions.predicted_class == predictions.class_label)[
        predictions.split == "test"
    ].mean()
    assert accuracy > 0.88 and to_pandas(
        tmp_path / "test_scores"
    ).accuracy.item() == pytest.approx(accuracy)
    np.testing.assert_allclose(predictions.probabilities.map(sum), 1)
    assert sorted(to_pandas(tmp_path / "history").epoch_no) == [1, 2, 3, 4, 5, 6]
    assert ModelStore(spark, f"{tmp_path}/store").load().count() == 1


def test_classifier_improves_over_epochs(spark, data_root):
    history = to_pandas(
        images.classifier_epoch_history(spark, f"{data_root}/sf0.1")
    ).set_index("epoch_no")
    assert history.train_loss.is_monotonic_decreasing and history.val_accuracy[6] > 0.88


def test_validation_labels_do_not_leak_into_training(spark, tmp_path):
    rows = sorted(row for row in awkward.tables()["labeled_grids"] if None not in row)
    n_validation = len(rows) // 10
    relabelled_rows = rows[:-n_validation] + [
        (*row[:2], 9) for row in rows[-n_validation:]
    ]
    original_history, relabelled_history = (
        to_pandas(
            images.classifier_epoch_history(
                spark, write_tables(tmp_path / name, labeled_grids=samples)
            )
        )
        for name, samples in (("original", rows), ("relabelled", relabelled_rows))
    )
    assert list(original_history.train_loss) == list(
        relabelled_history.train_loss
    ) and list(original_history.val_loss) != list(relabelled_history.val_loss)
    assert (set(original_history.n_train), set(original_history.n_validation)) == (
        {len(rows) - n_validation},
        {n_validation},
    )
