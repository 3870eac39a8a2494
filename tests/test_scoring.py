"""Test jobs that score saved models against single-machine reference implementations."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from lagline.models.networks import HOURLY_FAMILIES
from lagline.operators import joins
from lagline.plans.classifier import scoring as images
from lagline.plans.hourly import scoring as hourly
from lagline.plans.incidents.sql import REGULAR_HOURLY_SERIES
from tests import awkward, plain
from tests.support import assert_same_rows, to_pandas, run_sql, write_tables


@pytest.fixture(params=["given_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def dir_without_models(spark, tmp_path_factory):
    tables = awkward.tables() | {"saved_models": [], "zone_models": []}
    return write_tables(tmp_path_factory.mktemp("no_models"), **tables)


@pytest.mark.parametrize(
    ("job", "wanted"),
    [
        (hourly.score_saved_run, {"family": "lstm_model", "obs": 60, "neurons": 50}),
        (hourly.score_saved_bidirectional, {"family": "bi_lstm_model"}),
        (hourly.score_saved_cnn_lstm, {"family": "cnn_lstm_model"}),
        (hourly.score_saved_covariate, {"family": "multi_lstm_model"}),
    ],
)
def test_hourly_holdout_forecasts_match_reference(spark, data_dir, job, wanted):
    model = plain.read_stored_models(data_dir, **wanted)[-1]
    assert_same_rows(
        job(spark, data_dir),
        plain.reference_holdout_forecasts(
            plain.table(data_dir, "hourly_counts"), model
        ),
    )


def test_run_lookup_requires_matching_family_and_settings(spark, awkward_dir):
    settings = replace(
        hourly.REPLAY_RUN_SETTINGS,
        family="multi_lstm_model",
        obs=20,
        middle_layers=0,
        neurons=3,
        epochs=10,
    )
    assert_same_rows(
        hourly.score_saved_run(spark, awkward_dir, settings),
        hourly.score_saved_covariate(spark, awkward_dir),
    )
    assert hourly.score_saved_run(
        spark, awkward_dir, replace(settings, f_activation="Tanh")
    ).isEmpty()


def get_expected_model_ranks(data_dir):
    hourly_counts = plain.table(data_dir, "hourly_counts")
    scores = []
    for model in (
        model
        for model in plain.read_stored_models(data_dir)
        if model["family"] in HOURLY_FAMILIES
    ):
        forecasts = pd.DataFrame(
            plain.reference_holdout_forecasts(hourly_counts, model)
        )
        for series_id, errors in (forecasts[4] - forecasts[3]).groupby(forecasts[0]):
            scores.append(
                (
                    series_id,
                    model["model_id"],
                    model["family"],
                    plain.rmse(errors),
                    errors.abs().mean(),
                )
            )
    ranks = pd.DataFrame(scores).round(9).groupby(0)[3].rank(method="min")
    return [(*score, int(rank)) for score, rank in zip(scores, ranks)]


def test_all_saved_hourly_models_are_ranked(spark, data_dir):
    assert_same_rows(
        hourly.compare_saved_models(spark, data_dir), get_expected_model_ranks(data_dir)
    )


def test_models_exceeding_broadcast_threshold_are_scored_in_batches(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 6000)
    assert_same_rows(
        hourly.compare_saved_models(spark, awkward_dir),
        get_expected_model_ranks(awkward_dir),
    )


def test_per_city_incident_forecasts_match_reference(spark, data_dir):
    hourly_series = run_sql(data_dir, REGULAR_HOURLY_SERIES).to_pandas()
    expected = plain.reference_holdout_forecasts(
        hourly_series,
        plain.read_stored_models(data_dir, family="lstm_model")[-1],
        "city_name",
    )
    assert_same_rows(
        hourly.incidents_to_forecast(spark, data_dir),
        [row[:2] + row[3:] for row in expected],
    )


@pytest.mark.parametrize(
    ("family", "n_features"), [("lstm_model", 1), ("multi_lstm_model", 2)]
)
def test_recursive_hourly_forecasts_match_reference(
    spark, awkward_dir, family, n_features
):
    model = plain.read_stored_models(awkward_dir, family=family)[-1]
    expected = []
    for series_id, group in (
        plain.table(awkward_dir, "hourly_counts")
        .sort_values("hour_start")
        .groupby("series_id")
    ):
        values = group[["n_incidents", "length_in_meters"][:n_features]].to_numpy()
        feature_min = values.min(axis=0)
        feature_range = [span or 1 for span in np.ptp(values, axis=0)]
        scaled = ((values - feature_min) / feature_range).tolist()
        for horizon in range(1, 25 if len(group) >= model["obs"] else 0):
            scaled.append(
                [
                    plain.outputs(
                        family, model["layers"], [scaled[-model["obs"] :]]
                    ).item(),
                    *scaled[-1][1:],
                ]
            )
            target_hour = group.hour_start.max() + horizon * awkward.HOUR
            expected.append(
                (
                    series_id,
                    horizon,
                    target_hour,
                    scaled[-1][0] * feature_range[0] + feature_min[0],
                )
            )
    assert_same_rows(
        hourly.recursive_hourly_forecast(spark, awkward_dir, family=family), expected
    )


def test_classifier_predictions_and_metrics_match_reference(spark, data_dir):
    samples = run_sql(
        data_dir, "FROM labeled_grids WHERE pixels IS NOT NULL"
    ).to_pydict()
    layers = plain.read_stored_models(data_dir, family="mlp")[-1]["layers"]
    logits = plain.outputs(
        "mlp", layers, np.reshape(samples["pixels"], (-1, 1, 64)) / 255
    )
    probabilities = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
    rows = list(
        zip(
            samples["sample_id"],
            samples["class_label"],
            logits.argmax(axis=1),
            probabilities.tolist(),
        )
    )
    assert_same_rows(images.classify_saved(spark, data_dir), rows)

    sample_metrics = pd.DataFrame(
        (scope, label == predicted, -np.log(max(class_probs[label], 1e-7)))
        for _, label, predicted, class_probs in rows
        if label is not None
        for scope in (str(label), "all")
    )
    expected = [
        (scope, len(g), int(g[1].sum()), g[1].mean(), g[2].mean())
        for scope, g in sample_metrics.groupby(0)
    ]
    assert_same_rows(images.classification_metrics(spark, data_dir), expected)
    confusion = Counter(
        (label, predicted) for _, label, predicted, _ in rows if label is not None
    )
    assert_same_rows(
        images.classifier_confusion(spark, data_dir),
        [(*pair, n) for pair, n in confusion.items()],
    )


def test_identical_images_get_identical_probabilities(spark, given_dir, tmp_path):
    image = np.random.default_rng(0).integers(0, 256, (8, 8)).tolist()
    model = tuple(plain.read_stored_models(given_dir, family="mlp")[-1].values())
    data_dir = write_tables(
        tmp_path,
        labeled_grids=[(i, image, None) for i in range(301)],
        saved_models=[model],
    )
    assert (
        to_pandas(images.classify_saved(spark, data_dir))
        .probabilities.map(tuple)
        .nunique()
        == 1
    )
