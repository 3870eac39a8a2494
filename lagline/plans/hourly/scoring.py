"""Batch scoring of saved hourly models on the holdout set."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, timestamp_add

from lagline.functions.times import TimeGranularity
from lagline.models.networks import HOURLY_FAMILIES, Network
from lagline.models.scoring import (
    explode_forecast_steps,
    load_latest_network,
    predict,
    evaluate_all_networks,
)
from lagline.models.settings import STACKED_LSTM, Settings
from lagline.operators.metrics import rank_by_rmse, regression_metrics
from lagline.operators.ordering import SeriesSpec, tail_rows, with_positions
from lagline.operators.resample import resample_series
from lagline.operators.scaling import (
    bound_aggregates,
    bound_column_names,
    scaled,
    inverse_scale,
    join_scaler_bounds,
)
from lagline.operators.windows import build_forecast_segments, segments
from lagline.plans import job
from lagline.plans.hourly.samples import (
    COUNT,
    HOURLY_SERIES,
    LENGTH,
    HourlyDatasets,
    read_hourly_counts,
    select_recent_hours,
)
from lagline.plans.incidents.series import HOURLY_COLUMN_RENAMES
from lagline.schemas import RUN_SETTING_COLUMNS
from lagline.session import materialize
from lagline.sources.model_store import ModelStore
from lagline.sources.tables import read_distinct, read_table

REPLAY_RUN_SETTINGS = replace(
    STACKED_LSTM, obs=60, middle_layers=4, neurons=50, epochs=2
)
HOURLY_SERIES_BY_CITY = replace(HOURLY_SERIES, keys=("city_name",), null_keys=True)


def get_feature_columns(families: Iterable[str]) -> list[str]:
    """Return all feature columns required by the given model families. The count column is always first."""
    return [COUNT, LENGTH] if "multi_lstm_model" in families else [COUNT]


def forecast_holdout(
    df: DataFrame,
    networks: Mapping[int, Network],
    series_spec: SeriesSpec = HOURLY_SERIES,
) -> DataFrame:
    """Forecast each test hour one step ahead with every network that has enough training rows to fill its window.

    ``df`` holds the recent hours joined to their scaler bounds. Windows contain actual values, never earlier forecasts.
    """
    features = get_feature_columns(network.family for network in networks.values())
    window_sizes = {model_id: network.obs for model_id, network in networks.items()}
    n_train = col("first_test")
    segments_df = segments(
        df,
        series_spec.keys,
        array(*map(scaled, features)),
        least(n_train, lit(_max_window_size(networks))),
        start=n_train,
        labels=["hour_start", COUNT],
        constants=["first_test", *bound_column_names(COUNT)],
    )
    model_structs_sql = ", ".join(
        f"({model_id}L, {window_size})"
        for model_id, window_size in window_sizes.items()
    )
    model_segments_df = segments_df.selectExpr(
        "*",
        f"inline(cast(array({model_structs_sql}) AS array<struct<model_id: bigint, obs: int>>))",
    )
    return predict(model_segments_df.where(n_train >= col("obs")), networks).select(
        *series_spec.keys,
        "hour_start",
        "model_id",
        col(COUNT).alias("actual"),
        inverse_scale(col("outputs")[0], COUNT).alias("predicted"),
    )


def forecast_from_store(
    recent_df: DataFrame,
    store: ModelStore,
    run_name: str,
    series_spec: SeriesSpec = HOURLY_SERIES,
) -> DataFrame:
    """Run :func:`forecast_holdout` with the model and scalers stored under ``run_name``."""
    return _forecast_with_stored_scalers(
        recent_df,
        load_latest_network(store.load(run_name)),
        store,
        run_name,
        series_spec,
    )


@job
def score_saved_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = REPLAY_RUN_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Score every series with the latest saved model that matches the given family and eight run settings.

    Models in the ``saved_models`` table have no scalers, so scalers are fitted on each series' training hours.
    If ``store_dir`` is set, the model and its scalers are loaded from a training job's model store.
    """
    if store_dir:
        recent_df = select_recent_hours(
            read_hourly_counts(
                spark, data_dir, *get_feature_columns([settings.family])
            ),
            settings.obs,
        )
        return forecast_from_store(
            recent_df, ModelStore(spark, store_dir), settings.run_name
        )
    return _replay_forecasts(
        spark,
        data_dir,
        **{name: getattr(settings, name) for name in ("family", *RUN_SETTING_COLUMNS)},
    )


@job
def score_saved_bidirectional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout hours with the latest saved bidirectional LSTM."""
    return _replay_forecasts(spark, data_dir, family="bi_lstm_model")


@job
def score_saved_cnn_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout hours with the latest saved convolutional LSTM."""
    return _replay_forecasts(spark, data_dir, family="cnn_lstm_model")


@job
def score_saved_covariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout hours with the latest saved multivariate LSTM (counts and mean lengths)."""
    return _replay_forecasts(spark, data_dir, family="multi_lstm_model")


@job
def compare_saved_models(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Evaluate all saved hourly models on the same holdout hours and rank them by RMSE within each series.

    Models are read from the ``saved_models`` table or, if ``store_dir`` is set, from a training job's model store,
    where each model has its own scalers.
    """
    store = ModelStore(spark, store_dir) if store_dir else None
    models_df = store.load() if store else read_table(spark, data_dir, "saved_models")
    models_df = models_df.where(col("family").isin(*HOURLY_FAMILIES))
    hourly_df = read_hourly_counts(spark, data_dir, COUNT, LENGTH)
    lookback = models_df.agg(F.max("obs")).first()[0] or 1
    datasets = HourlyDatasets.hold_out(hourly_df, lookback)

    def build_forecasts(networks: Mapping[int, Network]) -> DataFrame:
        if not (store and networks):
            return forecast_holdout(
                datasets.recent_with(datasets.fitted([COUNT, LENGTH])), networks
            )
        model_runs = (
            models_df.where(col("model_id").isin(*networks))
            .select("model_id", "run_name")
            .collect()
        )
        forecast_dfs = (
            _forecast_with_stored_scalers(
                datasets.recent, {model_id: networks[model_id]}, store, run_name
            )
            for model_id, run_name in model_runs
        )
        return reduce(DataFrame.union, forecast_dfs)

    group_keys = ["series_id", "model_id"]
    metrics_df = evaluate_all_networks(
        models_df,
        lambda networks: regression_metrics(build_forecasts(networks), group_keys),
    )
    ranked_df = rank_by_rmse(metrics_df, HOURLY_SERIES.keys, "model_rank")
    result_df = ranked_df.join(models_df.select("model_id", "family"), "model_id")
    return result_df.select(
        "series_id", "model_id", "family", "rmse", "mae", "model_rank"
    )


@job
def incidents_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw reports into hourly counts per city and forecast the last 50 hours with the saved LSTM."""
    networks = load_latest_network(
        read_table(spark, data_dir, "saved_models"), family="lstm_model"
    )
    reports_df = read_distinct(spark, data_dir, "incidents", "city_name")
    hourly_df = resample_series(
        reports_df, ["city_name"], "incident_date", TimeGranularity.HOUR, []
    ).withColumnsRenamed(HOURLY_COLUMN_RENAMES)
    datasets = HourlyDatasets.hold_out(
        materialize(hourly_df), _max_window_size(networks), HOURLY_SERIES_BY_CITY
    )
    return forecast_holdout(
        datasets.recent_with(datasets.fitted([COUNT])), networks, HOURLY_SERIES_BY_CITY
    ).drop("model_id")


@job
def recursive_hourly_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 24, family: str = "lstm_model"
) -> DataFrame:
    """Forecast ``horizon`` hours past the end of each series with a saved model, feeding predictions back as input.

    There is no holdout set, so scalers are fitted on all rows of each series.
    """
    networks = load_latest_network(
        read_table(spark, data_dir, "saved_models"), family=family
    )
    features = get_feature_columns([family])
    window_size = _max_window_size(networks)
    hourly_df = read_hourly_counts(spark, data_dir, *features)
    latest_df = with_positions(
        tail_rows(hourly_df, HOURLY_SERIES, window_size),
        replace(HOURLY_SERIES, bounded=True),
    )
    input_df = latest_df.join(
        hourly_df.groupBy("series_id").agg(*bound_aggregates(*features)), "series_id"
    )
    scaled_features = array(*map(scaled, features))
    windows_df = build_forecast_segments(
        input_df,
        HOURLY_SERIES.keys,
        scaled_features,
        window_size,
        time="hour_start",
        constants=bound_column_names(COUNT),
    )
    return explode_forecast_steps(predict(windows_df, networks, horizon)).select(
        "series_id",
        "steps_ahead",
        timestamp_add("HOUR", "steps_ahead", "hour_start").alias("target_hour"),
        inverse_scale(col("output"), COUNT).alias("predicted"),
    )


def _max_window_size(networks: Mapping[int, Network]) -> int:
    return max((network.obs for network in networks.values()), default=1)


def _forecast_with_stored_scalers(
    recent_df: DataFrame,
    networks: Mapping[int, Network],
    store: ModelStore,
    run_name: str,
    series_spec: SeriesSpec = HOURLY_SERIES,
) -> DataFrame:
    features = get_feature_columns(network.family for network in networks.values())
    if networks:
        input_df = join_scaler_bounds(
            recent_df, store.load_scalers(run_name), series_spec.keys, features
        )
    else:
        input_df = recent_df.limit(0).withColumns(
            dict.fromkeys(bound_column_names(COUNT), lit(0.0))
        )
    return forecast_holdout(input_df, networks, series_spec)


def _replay_forecasts(
    spark: SparkSession, data_dir: str, **model_filters: object
) -> DataFrame:
    networks = load_latest_network(
        read_table(spark, data_dir, "saved_models"), **model_filters
    )
    features = get_feature_columns([model_filters["family"]])
    datasets = HourlyDatasets.hold_out(
        read_hourly_counts(spark, data_dir, *features), _max_window_size(networks)
    )
    return forecast_holdout(datasets.recent_with(datasets.fitted(features)), networks)
