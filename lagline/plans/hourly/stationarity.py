"""Stationarity checks for the hourly training series, on raw and log-transformed counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, stack

from lagline.functions.numbers import log2_transform
from lagline.operators.ordering import with_positions
from lagline.operators.profiling import compute_histogram
from lagline.operators.stationarity import adf_test, half_moments
from lagline.plans import job
from lagline.plans.hourly.samples import (
    COUNT,
    HOLDOUT_HOURS,
    HOURLY_SERIES,
    read_hourly_counts,
)
from lagline.session import materialize, resolve_output_dir
from lagline.sources.tables import write_table

SERIES_BY_TRANSFORM = replace(HOURLY_SERIES, keys=("series_id", "transform"))


def run_unit_root_tests(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each count series, raw and as log2(count + 1). Requires row positions."""
    return adf_test(_explode_transforms(df), [*keys, "transform"], "y")


@job
def hourly_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data for each training series, raw and as log2(count + 1)."""
    transformed_df = _explode_transforms(
        _read_training_series(spark, data_dir).where("pos < length")
    )
    return transformed_df.selectExpr(
        "series_id", "hour_start", "transform", "pos", "y AS reading"
    )


@job
def split_half_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each training series for drift by comparing the mean and variance of its two halves."""
    return _compute_half_moments(_read_training_series(spark, data_dir))


@job
def count_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute histograms of each training series' hourly counts, raw and as log2(count + 1)."""
    return _compute_histograms(
        materialize(_read_training_series(spark, data_dir)), bins
    )


@job
def stationarity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each training series, raw and as log2(count + 1).

    Also writes ``half_moments`` and ``histograms``.
    """
    output_path = resolve_output_dir(spark, output_dir, "stationarity_report")
    df = materialize(_read_training_series(spark, data_dir))
    write_table(_compute_half_moments(df), output_path, "half_moments")
    write_table(_compute_histograms(df, 10), output_path, "histograms")
    return run_unit_root_tests(df, HOURLY_SERIES.keys)


def _read_training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows, with ``length`` excluding the test hours. Series with only test hours are retained."""
    df = with_positions(read_hourly_counts(spark, data_dir, COUNT), HOURLY_SERIES)
    return df.withColumn("length", expr(f"greatest(length - {HOLDOUT_HOURS}, 0)"))


def _explode_transforms(df: DataFrame) -> DataFrame:
    count = col(COUNT).cast("double")
    transforms = stack(
        lit(2), lit("raw"), count, lit("log2"), log2_transform(count, offset=1)
    )
    return df.select("*", transforms.alias("transform", "y"))


def _compute_half_moments(df: DataFrame) -> DataFrame:
    return half_moments(df.where("pos < length"), HOURLY_SERIES.keys, COUNT)


def _compute_histograms(df: DataFrame, bins: int) -> DataFrame:
    histogram_df = compute_histogram(
        _explode_transforms(df.where("pos < length")), SERIES_BY_TRANSFORM, "y", bins
    )
    return histogram_df.withColumnRenamed("n", "n_hours")
