"""Jobs that evaluate logged forecasts against the actual hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    struct,
)

from lagline.functions.numbers import nan_to_null
from lagline.functions.times import TimeGranularity
from lagline.operators.joins import join_group_stats
from lagline.operators.metrics import rank_by_rmse, regression_metrics, rmse
from lagline.operators.ordering import tail_rows
from lagline.plans import job
from lagline.plans.hourly.samples import (
    COUNT,
    HOLDOUT_HOURS,
    HOURLY_SERIES,
    read_hourly_counts,
)
from lagline.session import materialize, materialize_with_sum, repartition_by_size
from lagline.sources.tables import read_table

FORECAST_KEYS = ("run_id", "series_id", "target_hour", "steps_ahead")
HOUR_KEYS = ["series_id", "target_hour"]
# Errors within this tolerance are treated as equal.
ERROR_TOLERANCE = 1e-9


def latest_forecasts(log: DataFrame) -> DataFrame:
    """Return the latest logged version of each forecast, even if its value is null. NaN is converted to null."""
    return log.groupBy(*FORECAST_KEYS).agg(
        max_by(nan_to_null("predicted"), "logged_at").alias("predicted"),
        F.max("logged_at").alias("logged_at"),
    )


def to_actuals(hourly_counts: DataFrame) -> DataFrame:
    """Rename the hourly count columns so they can be joined to forecasts as actuals."""
    return hourly_counts.selectExpr(
        "series_id", "hour_start AS target_hour", f"{COUNT} AS actual"
    )


@job
def align_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's shortest-horizon forecasts to the actuals, including holdout hours it did not forecast."""
    log = read_table(spark, data_dir, "forecast_log")
    hourly_counts = read_hourly_counts(spark, data_dir, COUNT)
    holdout_hours = (
        _get_holdout_actuals(hourly_counts)
        .groupBy("series_id")
        .agg(collect_list("target_hour").alias("target_hour"))
    )
    run_series, n_rows = materialize_with_sum(
        log.groupBy("run_id", "series_id").count(), col("count") + HOLDOUT_HOURS
    )
    expected_hours = join_group_stats(
        run_series.drop("count"), holdout_hours, ["series_id"]
    ).withColumn("target_hour", explode("target_hour"))
    # Repartition first: the keys are nearly unique, so map-side aggregation would only buffer the whole scan in memory.
    repartitioned = repartition_by_size(
        log.unionByName(expected_hours, allowMissingColumns=True),
        n_rows,
        "run_id",
        *HOUR_KEYS,
    )
    shortest_horizon = repartitioned.groupBy("run_id", *HOUR_KEYS).agg(
        F.min("steps_ahead").alias("steps_ahead"),
        max_by(
            nan_to_null("predicted"), struct(-col("steps_ahead"), "logged_at")
        ).alias("predicted"),
    )
    return shortest_horizon.join(
        to_actuals(hourly_counts), HOUR_KEYS, "left"
    ).selectExpr(
        "run_id",
        "series_id",
        "target_hour AS hour_start",
        "actual",
        "steps_ahead",
        "predicted",
    )


@job
def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE, RMSE and MAE per run, series and horizon."""
    forecasts, hourly_counts = _read_forecasts_and_hours(spark, data_dir)
    joined = forecasts.join(to_actuals(hourly_counts), HOUR_KEYS, "left")
    return regression_metrics(
        joined, ["run_id", "series_id", "steps_ahead"], count("*").alias("n_forecasts")
    )


@job
def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's one-step RMSE with the naive (1-hour lag) and seasonal naive (24-hour lag) baselines."""
    forecasts, hourly_counts = _read_forecasts_and_hours(spark, data_dir)
    lags = {"actual": 0, "last_hour": 1, "last_day": 24}
    lagged_actuals = (
        hourly_counts.withColumn("lag", explode(lit(list(lags.values()))))
        .groupBy(
            "series_id",
            (TimeGranularity.HOUR.number("hour_start") + col("lag")).alias("hour"),
        )
        .agg(
            *(
                expr(f"max(if(lag = {lag}, {COUNT}, NULL)) AS {name}")
                for name, lag in lags.items()
            )
        )
        .dropna()
        .withColumn("target_hour", TimeGranularity.HOUR.start(col("hour")))
    )
    joined = _filter_one_step_forecasts(forecasts).join(lagged_actuals, HOUR_KEYS)
    errors = joined.groupBy("run_id").agg(
        count("*").alias("n"),
        rmse(expr("predicted - actual")).alias("rmse"),
        rmse(expr("last_hour - actual")).alias("rmse_last_hour"),
        rmse(expr("last_day - actual")).alias("rmse_last_day"),
    )
    return errors.withColumn(
        "beats_both",
        expr("least(rmse_last_hour, rmse_last_day) - rmse") > ERROR_TOLERANCE,
    )


@job
def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by holdout RMSE within each series, excluding runs that did not forecast every holdout hour."""
    families = read_table(spark, data_dir, "training_runs").select("run_id", "family")
    ranked = rank_by_rmse(
        _compute_holdout_errors(spark, data_dir), ["series_id"], "run_rank"
    ).join(families, "run_id", "left")
    return ranked.select("series_id", "run_id", "family", "rmse", "mae", "run_rank")


@job
def family_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean holdout RMSE and the number of per-series wins for each model family and window length."""
    runs = read_table(spark, data_dir, "training_runs").select(
        "run_id", "family", "obs"
    )
    run_errors = materialize(
        _compute_holdout_errors(spark, data_dir).join(runs, "run_id")
    )
    best_per_series = run_errors.groupBy("series_id").agg(
        F.min("rmse").alias("best_rmse")
    )
    return (
        join_group_stats(run_errors, best_per_series, ["series_id"])
        .groupBy("family", "obs")
        .agg(
            count_distinct("run_id").alias("n_runs"),
            count("*").alias("n_entries"),
            count_if(expr("rmse - best_rmse") <= ERROR_TOLERANCE).alias("n_wins"),
            avg("rmse").alias("mean_rmse"),
        )
    )


def _read_forecasts_and_hours(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return latest_forecasts(
        read_table(spark, data_dir, "forecast_log")
    ), read_hourly_counts(spark, data_dir, COUNT)


def _get_holdout_actuals(hourly_counts: DataFrame) -> DataFrame:
    return to_actuals(tail_rows(hourly_counts, HOURLY_SERIES, HOLDOUT_HOURS))


def _filter_one_step_forecasts(forecasts: DataFrame) -> DataFrame:
    return forecasts.where("steps_ahead = 1 AND predicted IS NOT NULL")


def _compute_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and MAE of each run and series that has a one-step forecast for every holdout hour."""
    forecasts, hourly_counts = _read_forecasts_and_hours(spark, data_dir)
    errors = regression_metrics(
        _filter_one_step_forecasts(forecasts).join(
            _get_holdout_actuals(hourly_counts), HOUR_KEYS
        ),
        ["series_id", "run_id"],
    )
    return errors.where(col("n_pairs") == HOLDOUT_HOURS).select(
        "series_id", "run_id", "rmse", "mae"
    )
