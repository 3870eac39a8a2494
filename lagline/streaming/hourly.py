"""Streaming jobs over hourly counts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    inline,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from lagline.functions.numbers import minmax_scale, minmax_unscale
from lagline.functions.times import TimeGranularity
from lagline.models.networks import Network
from lagline.models.scoring import load_latest_network, predict
from lagline.operators.ordering import tail_rows
from lagline.plans import job
from lagline.plans.hourly.samples import COUNT, HOURLY_SERIES, WINDOW_HOURS
from lagline.session import resolve_output_dir, create_small_df, repartition_for_compute
from lagline.sources.tables import read_stream, read_table
from lagline.sources.versioned import VersionedTable
from lagline.streaming.runner import run_available_now

BLOCK_HOURS = 1024

_SUMMARY_SCHEMA = "series_id bigint, n_rows bigint, least double, greatest double"
_LATEST_HOURS_DDL = f"latest array<struct<hour_start: timestamp_ntz, {COUNT}: double>>"
_FORECAST_SCHEMA = (
    "series_id bigint, n_rows bigint, target_hour timestamp_ntz, predicted double"
)


@job
def stream_lag_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = WINDOW_HOURS,
) -> DataFrame:
    """Append a training sample to ``samples`` once its target hour and the preceding ``steps`` clock hours arrive.

    State is keyed by series and block of hours, so each entry is bounded regardless of series length. Hours near
    the end of a block are replicated to the next block, whose first windows need them.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_lag_windows")
    block_ids = expr(
        f"sequence(floor(hour / {BLOCK_HOURS}), floor((hour + {steps}) / {BLOCK_HOURS}))"
    )
    completed_df = (
        read_stream(spark, data_dir, "hourly_counts")
        .select(
            "series_id", TimeGranularity.HOUR.number("hour_start").alias("hour"), COUNT
        )
        .withColumn("block", explode(block_ids))
        .groupBy("series_id", "block")
        .applyInPandasWithState(
            partial(_emit_completed_windows, steps),
            "series_id bigint, first_hour bigint, counts array<double>, starts array<int>",
            "counts binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    samples_df = completed_df.withColumn("start", explode("starts")).select(
        "series_id",
        TimeGranularity.HOUR.start(expr(f"first_hour + start + {steps}")).alias(
            "hour_start"
        ),
        expr(f"slice(counts, start + 1, {steps}) AS x"),
        expr(f"counts[start + {steps}] AS y"),
    )
    run_available_now(
        spark,
        samples_df.writeStream.format("parquet").option("path", f"{job_dir}/samples"),
        job_dir,
    )
    return spark.read.schema(samples_df.schema).parquet(f"{job_dir}/samples")


@job
def stream_next_hour_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each series' next-hour forecast into ``forecasts``, using the latest saved LSTM.

    ``summaries`` holds the state needed per series: its row count, min, max and latest window. Each micro-batch
    is pre-aggregated to that form before the shuffle, so a skewed series does not cause a straggler task. When a
    newer model has been saved, all series are rescored from their summaries.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_next_hour_forecast")
    networks = load_latest_network(
        read_table(spark, data_dir, "saved_models"), family="lstm_model"
    )
    if not networks:
        return create_small_df(spark, [], _FORECAST_SCHEMA)
    ((model_id, network),) = networks.items()
    # Each summary holds one window, so a model with a different window length reprocesses the stream from the start.
    job_dir = f"{job_dir}/obs_{network.obs}"
    summary_table, forecast_table = (
        VersionedTable(
            spark, f"{job_dir}/{name}", StructType.fromDDL(schema), HOURLY_SERIES.keys
        )
        for name, schema in (
            ("summaries", f"{_SUMMARY_SCHEMA}, {_LATEST_HOURS_DDL}"),
            ("forecasts", f"{_FORECAST_SCHEMA}, model_id bigint"),
        )
    )

    def rescore(series_df: DataFrame) -> None:
        eligible_df = summary_table.read(series_df.select("series_id")).where(
            col("n_rows") >= network.obs
        )
        forecast_table.append(
            _forecast_next_hour(eligible_df, networks), forecast_table.next_version
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary_table.append(
            _merge_summaries(
                summary_table.read(batch_df.select("series_id")), batch_df, network.obs
            ),
            batch_id,
        )
        rescore(batch_df)

    hourly_df = read_stream(spark, data_dir, "hourly_counts").select(
        "series_id", "hour_start", COUNT
    )
    run_available_now(spark, hourly_df.writeStream.foreachBatch(process_batch), job_dir)
    stale_df = forecast_table.read().where(col("model_id") != model_id)
    if not stale_df.isEmpty():
        rescore(stale_df)
    return forecast_table.read().drop("model_id")


def _emit_completed_windows(
    steps: int, key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a block's state with new rows, and emit its counts with the start offsets of newly completed windows."""
    series_id, block_id = key
    first_hour = block_id * BLOCK_HOURS - steps
    previous_counts = (
        np.frombuffer(state.get[0])
        if state.exists
        else np.full(steps + BLOCK_HOURS, np.nan)
    )
    if not len(previous_counts):
        return
    counts = previous_counts.copy()
    for pdf in arrivals:
        counts[pdf["hour"].to_numpy() - first_hour] = pdf[COUNT].to_numpy()
    # A full block has no more windows to emit, so store only an empty completion marker.
    state.update((counts.tobytes() if np.isnan(counts).any() else b"",))

    was_incomplete, is_incomplete = (
        np.convolve(np.isnan(values), np.ones(steps + 1), "valid") > 0
        for values in (previous_counts, counts)
    )
    starts = np.flatnonzero(was_incomplete & ~is_incomplete).astype(np.int32)
    if len(starts):
        yield pd.DataFrame(
            [
                {
                    "series_id": series_id,
                    "first_hour": first_hour,
                    "counts": counts,
                    "starts": starts,
                }
            ]
        )


def _merge_summaries(
    stored_df: DataFrame, batch_df: DataFrame, window_size: int
) -> DataFrame:
    """Merge a batch of new rows into the stored per-series summaries."""
    new_stats_df = batch_df.selectExpr(
        "series_id", "1L AS n_rows", f"{COUNT} AS least", f"{COUNT} AS greatest"
    )
    recent_df = tail_rows(
        stored_df.select("series_id", inline("latest")).unionByName(batch_df),
        HOURLY_SERIES,
        window_size,
    )
    recent_df = recent_df.select("series_id", struct("hour_start", COUNT).alias("row"))
    combined_df = (
        stored_df.drop("latest")
        .unionByName(new_stats_df)
        .unionByName(recent_df, allowMissingColumns=True)
    )
    return combined_df.groupBy("series_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        sort_array(collect_list("row")).alias("latest"),
    )


def _forecast_next_hour(
    summaries_df: DataFrame, networks: Mapping[int, Network]
) -> DataFrame:
    bounds = col("least"), col("greatest")
    x = transform("latest", lambda row: array(minmax_scale(row[COUNT], *bounds)))
    samples = expr(
        "array(struct(element_at(latest, -1).hour_start + INTERVAL 1 HOUR AS target_hour))"
    )
    windows_df = (
        repartition_for_compute(summaries_df, "series_id")
        .withColumns({"x": x, "samples": samples})
        .drop("latest")
    )
    predicted = minmax_unscale(col("outputs")[0], *bounds).alias("predicted")
    return predict(windows_df, networks).select(
        "series_id", "n_rows", "target_hour", predicted, "model_id"
    )
