"""Naive single-machine reference implementations of logic SQL cannot express, sharing no code with the library."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from lagline.schemas import LAND_MEASURES


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def read_stored_models(
    data_dir: str, name: str = "saved_models", **filters
) -> list[dict]:
    """Return the rows of a model table that match ``filters``, oldest first."""
    models = pq.read_table(f"{data_dir}/{name}.parquet").sort_by("model_id").to_pylist()
    return [
        model
        for model in models
        if all(model[key] == value for key, value in filters.items())
    ]


def complete_months(data_dir: str) -> dict[int, pd.DataFrame]:
    monthly_pdf = (
        table(data_dir, "temperatures")
        .drop_duplicates(["zone_id", "dt"])
        .dropna(subset=LAND_MEASURES)
    )
    return {
        zone_id: zone_pdf.sort_values("dt", ignore_index=True)
        for zone_id, zone_pdf in monthly_pdf.groupby("zone_id")
    }


def _affine(layer, x):
    return x @ np.array(layer["w"]) + layer["b"]


def _compute_hidden_states(layer, steps):
    h = c = np.zeros((len(steps[0]), len(layer["u"])))
    w = np.array(layer["w"])
    u = np.array(layer["u"])
    states = []
    for x in steps:
        i, f, g, o = np.split(x @ w + h @ u + layer["b"], 4, axis=1)
        c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
        h = np.tanh(c) / (1 + np.exp(-o))
        states.append(h)
    return states


def outputs(family: str, layers: list[dict], windows) -> np.ndarray:
    """Run a stored network's forward pass on windows of shape (sample, step, feature)."""
    steps = list(np.asarray(windows, float).swapaxes(0, 1))
    if family == "mlp":
        return _affine(
            layers[2], _affine(layers[1], _affine(layers[0], steps[0]).clip(0)).clip(0)
        )
    if family == "temperature_lstm":
        return _affine(
            layers[2],
            np.tanh(_affine(layers[1], _compute_hidden_states(layers[0], steps)[-1])),
        )
    if family == "temperature_cnn":
        conv_outputs = [
            _affine(layers[0], np.hstack(steps[i : i + 5])).clip(0)
            for i in range(len(steps) - 4)
        ]
        return _affine(
            layers[2],
            _affine(
                layers[1],
                np.hstack([(x[:, ::2] + x[:, 1::2]) / 2 for x in conv_outputs]),
            ),
        )
    if family == "bi_lstm_model":
        for forward_layer, backward_layer in zip(layers[::2], layers[1::2]):
            forward_states, backward_states = (
                _compute_hidden_states(forward_layer, steps),
                _compute_hidden_states(backward_layer, steps[::-1])[::-1],
            )
            steps = [np.hstack(pair) for pair in zip(forward_states, backward_states)]
        return _affine(
            layers[-1], np.hstack([forward_states[-1], backward_states[0]])
        ).clip(0)
    if family == "cnn_lstm_model":
        conv_steps = [_affine(layers[0], step).clip(0) for step in steps]
        halves, layers = (
            conv_steps[: len(steps) // 2],
            conv_steps[len(steps) // 2 :],
        ), layers[1:]
        steps = [
            np.hstack([np.maximum(*pair) for pair in zip(half[::2], half[1::2])])
            for half in halves
        ]
    for layer in layers[:-1]:
        steps = _compute_hidden_states(layer, steps)
    return _affine(layers[-1], steps[-1]).clip(0)


def reference_holdout_forecasts(
    hourly_pdf: pd.DataFrame, model: dict, key: str = "series_id"
) -> list[tuple]:
    """Return (key, hour, model ID, actual, forecast) for the last 50 rows of each series with enough history."""
    columns = ["n_incidents", "length_in_meters"][
        : 1 + (model["family"] == "multi_lstm_model")
    ]
    rows = []
    for _, series in hourly_pdf.sort_values("hour_start").groupby(key, dropna=False):
        values, n = series[columns].to_numpy(float), len(series)
        if n - 50 >= model["obs"]:
            train_min, train_range = values[:-50].min(axis=0), np.ptp(
                values[:-50], axis=0
            )
            train_range[train_range == 0] = 1
            windows = [
                (values[i - model["obs"] : i] - train_min) / train_range
                for i in range(n - 50, n)
            ]
            forecasts = (
                outputs(model["family"], model["layers"], windows)[:, 0]
                * train_range[0]
                + train_min[0]
            )
            holdout = series[-50:]
            rows += zip(
                holdout[key],
                holdout.hour_start,
                [model["model_id"]] * 50,
                holdout.n_incidents,
                forecasts,
            )
    return rows


def reference_monthly_forecasts(
    monthly_pdf, family, layers, origins, horizon=1, bounds=None
) -> np.ndarray:
    """Return recursive multi-step forecasts in Celsius, with shape (origin, step)."""
    values = monthly_pdf[list(LAND_MEASURES)].to_numpy().copy()
    low, high = bounds or (values[:, 0].min(), values[:, 0].max())
    values[:, 0] = 2 * (values[:, 0] - low) / (high - low or 1) - 1
    windows = np.array([values[origin - 12 : origin] for origin in origins]).reshape(
        -1, 12, 6
    )
    forecasts = []
    for _ in range(horizon):
        forecasts.append(outputs(family, layers, windows)[:, 0])
        windows = windows[:, [*range(1, 12), 11]]
        windows[:, -1, 0] = forecasts[-1]
    return (np.array(forecasts).T + 1) / 2 * (high - low or 1) + low


def reference_adf_test(y, max_lag=None, autolag=True) -> tuple:
    """Run the augmented Dickey-Fuller test, one OLS fit per lag, and return (length, lag, rows used, statistic)."""
    y, n = np.asarray(y, float), len(y)
    if n < 20 or not np.isfinite(y).all():
        return n, None, None, None
    lag_limit = min(
        math.ceil(12 * (n / 100) ** 0.25) if max_lag is None else max_lag, n // 2 - 2
    )
    diffs = np.diff(y)

    def fit_ols(lag, start):
        lagged_diffs = [
            diffs[start - offset : n - 1 - offset] for offset in range(1, lag + 1)
        ]
        x = np.column_stack([y[start:-1], np.ones(n - 1 - start), *lagged_diffs])
        target = diffs[start:]
        beta, _, rank, _ = np.linalg.lstsq(x, target)
        return x, beta, rank, np.sum((target - x @ beta) ** 2)

    _, _, rank, rss = fit_ols(lag_limit, lag_limit)
    if rank < lag_limit + 2 or rss <= 1e-16 * max(1, diffs @ diffs):
        return n, None, None, None
    candidate_lags = range(lag_limit + 1) if autolag else [lag_limit]
    lag = min(
        candidate_lags,
        key=lambda lag: (n - 1 - lag_limit) * math.log(fit_ols(lag, lag_limit)[3])
        + 2 * lag,
    )
    x, beta, _, rss = fit_ols(lag, lag)
    variance = rss / (len(x) - lag - 2) * np.sum(np.linalg.pinv(x)[0] ** 2)
    return n, lag, len(x), float(beta[0] / math.sqrt(variance))


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
