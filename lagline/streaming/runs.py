"""Streaming jobs for the forecasts and batch losses logged by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    sort_array,
    sqrt,
    struct,
    to_date,
)
from pyspark.sql.types import StructType

from lagline.functions.numbers import nan_to_null
from lagline.operators.ordering import WindowAggregate, with_window_aggregates
from lagline.operators.splits import VALIDATION
from lagline.plans import job
from lagline.plans.runs.forecasts import (
    FORECAST_KEYS,
    HOUR_KEYS,
    to_actuals,
    latest_forecasts,
)
from lagline.plans.runs.history import EPOCH_KEYS, EPOCH_SERIES, LOSS_TOLERANCE
from lagline.session import materialize, resolve_output_dir
from lagline.sources.tables import read_stream
from lagline.sources.versioned import VersionedTable
from lagline.streaming.runner import create_append_writer, run_available_now

_STATUS_SCHEMA = (
    "run_id bigint, fold int, n_batches bigint, last_epoch int, best_epoch int, best_val_loss double, "
    "diverged boolean"
)


@job
def stream_forecast_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert logged forecasts into ``forecasts``. An older forecast never overwrites a newer one."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_forecast_upsert")
    log = read_stream(spark, data_dir, "forecast_log")
    merge_aggregates = {
        "predicted": "max_by(predicted, logged_at)",
        "logged_at": "max(logged_at)",
    }
    forecasts = VersionedTable(
        spark, f"{job_dir}/forecasts", log.schema, FORECAST_KEYS, merge_aggregates
    )
    run_available_now(
        spark, create_append_writer(forecasts, log, latest_forecasts), job_dir
    )
    return forecasts.read()


@job
def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, lanes: int = 4
) -> DataFrame:
    """Track daily RMSE and MAE per run from streams of forecasts and actual counts.

    A stream-stream join appends the error of every logged forecast to ``pairs``. Many runs may forecast the
    same hour, so the join key is salted into ``lanes`` buckets; this value must not change across restarts.
    A second query keeps the pairs for each run, series and day in state, where a later forecast supersedes
    an earlier one, and upserts the error sums into ``errors`` only for the days that changed.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_forecast_errors")
    log = read_stream(spark, data_dir, "forecast_log").withColumn(
        "lane", pmod(F.hash("run_id"), lanes)
    )
    actuals = to_actuals(read_stream(spark, data_dir, "hourly_counts"))
    pairs = log.join(
        actuals.withColumn("lane", explode(lit(list(range(lanes))))),
        [*HOUR_KEYS, "lane"],
    )
    pairs = pairs.select(
        *FORECAST_KEYS,
        "logged_at",
        nan_to_null(expr("predicted - actual")).alias("error"),
    )
    run_available_now(
        spark,
        pairs.writeStream.format("parquet").option("path", f"{job_dir}/pairs"),
        job_dir,
    )

    keys = "run_id", "series_id", "target_day"
    stored_pairs = spark.readStream.schema(pairs.schema).parquet(f"{job_dir}/pairs")
    daily_pairs = stored_pairs.withColumn("target_day", to_date("target_hour")).groupBy(
        *keys
    )
    pair = struct(
        struct("target_hour", "steps_ahead").alias("target"), "logged_at", "error"
    )
    daily_pairs = daily_pairs.agg(sort_array(collect_set(pair)).alias("log"))
    latest_errors_sql = "filter(log, (pair, at) -> pair.error IS NOT NULL AND NOT pair.target <=> get(log, at + 1).target).error"
    error_sums = daily_pairs.withColumn("current", expr(latest_errors_sql)).selectExpr(
        *keys,
        "size(current) AS n_pairs",
        "aggregate(current, 0D, (total, error) -> total + error * error) AS squared",
        "aggregate(current, 0D, (total, error) -> total + abs(error)) AS absolute",
    )
    errors = VersionedTable(spark, f"{job_dir}/errors", error_sums.schema, keys)
    run_available_now(spark, create_append_writer(errors, error_sums), errors.path)
    return (
        errors.read()
        .where("n_pairs > 0")
        .groupBy("run_id", "target_day")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            sqrt(F.sum("squared") / F.sum("n_pairs")).alias("rmse"),
            (F.sum("absolute") / F.sum("n_pairs")).alias("mae"),
        )
    )


@job
def stream_training_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the training log and write each fold's progress, best epoch and divergence flag to ``status``.

    The state holds the distinct training batches in each bucket (``stretch``) of 1,024 batch numbers in an epoch.
    These sets are bounded and combined map-side, so neither long epochs nor heavy duplication cause skew.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_training_monitor")
    keys = [*EPOCH_KEYS, "phase", "stretch"]
    log = read_stream(spark, data_dir, "training_log").withColumn(
        "stretch", shiftright("batch_no", 10)
    )
    batch_sets = log.groupBy(*keys).agg(
        expr("collect_set(struct(batch_no, n_samples, loss)) AS batches")
    )
    totals = batch_sets.withColumn(
        "scored", expr("filter(batches, b -> b.loss IS NOT NULL AND NOT isnan(b.loss))")
    )
    totals = totals.selectExpr(
        *keys,
        "size(batches) AS n_batches",
        "exists(batches, b -> isnan(b.loss)) AS diverged",
        "aggregate(scored, 0D, (total, b) -> total + b.loss * b.n_samples) AS loss_sum",
        "aggregate(scored, 0L, (total, b) -> total + b.n_samples) AS n_scored",
    )
    bucket_totals = VersionedTable(spark, f"{job_dir}/stretches", totals.schema, keys)
    status = VersionedTable(
        spark,
        f"{job_dir}/status",
        StructType.fromDDL(_STATUS_SCHEMA),
        EPOCH_SERIES.keys,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        bucket_totals.append(batch_df, batch_id)
        status.append(
            _compute_training_status(
                bucket_totals.read(batch_df.select(*EPOCH_SERIES.keys))
            ),
            batch_id,
        )

    run_available_now(
        spark,
        totals.writeStream.outputMode("update").foreachBatch(write_batch),
        job_dir,
    )
    return status.read()


def _compute_training_status(bucket_totals: DataFrame) -> DataFrame:
    validation_filter = f"FILTER (WHERE phase = '{VALIDATION}')"
    epochs = bucket_totals.groupBy(*EPOCH_KEYS).agg(
        F.sum("n_batches").alias("n_batches"),
        bool_or("diverged").alias("diverged"),
        expr(
            f"try_divide(sum(loss_sum) {validation_filter}, sum(n_scored) {validation_filter}) AS val_loss"
        ),
    )
    with_best_loss = with_window_aggregates(
        epochs, EPOCH_SERIES, best_val_loss=WindowAggregate("min", col("val_loss"))
    )
    return with_best_loss.groupBy(*EPOCH_SERIES.keys, "best_val_loss").agg(
        F.sum("n_batches").alias("n_batches"),
        F.max("epoch_no").alias("last_epoch"),
        expr(
            f"min(epoch_no) FILTER (WHERE val_loss - best_val_loss <= {LOSS_TOLERANCE}D) AS best_epoch"
        ),
        bool_or("diverged").alias("diverged"),
    )
