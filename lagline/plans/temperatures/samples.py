"""Cleaning, scaling and windowing of temperature data for the forecasting models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from lagline.functions.numbers import SIGNED_RANGE
from lagline.operators.ordering import SeriesSpec, with_positions
from lagline.operators.scaling import (
    bound_column_names,
    scaled,
    inverse_scale,
    with_scaler_bounds,
)
from lagline.operators.splits import batch_number, validation_split
from lagline.operators.windows import build_sliding_windows
from lagline.plans import job
from lagline.schemas import LAND_MEASURES
from lagline.sources.tables import read_distinct

TARGET_COLUMN = LAND_MEASURES[0]
TARGET_BOUND_COLUMNS = tuple(bound_column_names(TARGET_COLUMN))
WINDOW_MONTHS = 12

# After deduplication a zone has one row per month, so its size is bounded: 1,200 rows per century.
MONTHLY_SERIES = SeriesSpec(("zone_id",), ("dt",), bounded=True, null_keys=False)


def read_months(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    """Read each zone's deduplicated monthly rows, including those with nulls, and add ``pos`` and ``length``."""
    return with_positions(
        read_distinct(spark, data_dir, "temperatures", *measures), MONTHLY_SERIES
    )


def read_complete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the months that have all six land measures, with ``pos`` and ``length`` computed over those rows only."""
    return with_positions(
        read_distinct(spark, data_dir, "temperatures", *LAND_MEASURES).dropna(),
        MONTHLY_SERIES,
    )


def scale_target() -> Column:
    """Min-max scale the average temperature to [-1, 1] using the row's scaler bound columns."""
    return scaled(TARGET_COLUMN, SIGNED_RANGE)


def to_celsius(output: Column) -> Column:
    """Inverse-scale a network output to degrees Celsius using the row's scaler bound columns."""
    return inverse_scale(output, TARGET_COLUMN, SIGNED_RANGE)


def timestep_features() -> Column:
    """Build the feature vector for one month: the six land measures, with only the first (the target) scaled."""
    return array(scale_target(), *LAND_MEASURES[1:])


@job
def temperature_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ocean columns and incomplete months, and scale each zone's target to [-1, 1]."""
    months_df = with_scaler_bounds(
        read_complete_months(spark, data_dir), MONTHLY_SERIES, [TARGET_COLUMN]
    )
    return months_df.select(
        "zone_id", "dt", "pos", scale_target().alias("target_scaled"), *LAND_MEASURES
    )


@job
def multivariate_windows(
    spark: SparkSession,
    data_dir: str,
    steps: int = WINDOW_MONTHS,
    batch_size: int = 12,
    drop_last: bool = False,
) -> DataFrame:
    """Build per-zone sliding windows of ``steps`` months by six measures, assigned to time-ordered batches.

    With ``drop_last``, each zone's final month is not used as a label.
    """
    months_df = with_scaler_bounds(
        read_complete_months(spark, data_dir), MONTHLY_SERIES, [TARGET_COLUMN]
    ).withColumn("y", scale_target())
    if drop_last:
        months_df = months_df.where("pos < length - 1")
    windows_df = build_sliding_windows(
        months_df, MONTHLY_SERIES.keys, timestep_features(), steps, labels=["dt", "y"]
    )
    batch_no = batch_number(col("pos") - steps, batch_size).alias("batch_no")
    return windows_df.select("zone_id", "dt", "pos", batch_no, "x", "y")


@job
def temperature_validation_split(
    spark: SparkSession, data_dir: str, percent: int = 10, gap: int = 1
) -> DataFrame:
    """Split each zone's complete months chronologically into ``train``, ``gap`` and ``validation`` (default 10%)."""
    split = coalesce(
        validation_split(col("pos"), col("length"), percent, gap), lit("gap")
    )
    return read_complete_months(spark, data_dir).select(
        "zone_id", "dt", "pos", split.alias("split")
    )
