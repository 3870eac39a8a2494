"""Event-based time series: regular series per city or road, and one global series of all incident reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lagline.functions.numbers import finite_or_null
from lagline.functions.times import TimeGranularity
from lagline.operators.ordering import SeriesSpec, with_positions
from lagline.operators.resample import resample_series
from lagline.operators.stationarity import adf_test
from lagline.operators.windows import build_sliding_windows
from lagline.plans import job
from lagline.plans.incidents.quality import fill_missing_roads
from lagline.schemas import INCIDENT_MEASURES, ROW_KEYS
from lagline.sources.tables import read_distinct, read_table

HOURLY_COLUMN_RENAMES = {"bucket": "hour_start", "n": "n_incidents"}

# Any number of reports can share a timestamp, so chunking by time range would not bound the chunk size.
GLOBAL_REPORT_SERIES = SeriesSpec((), ("incident_date", "incident_id"))
CITY_REPORT_SERIES = SeriesSpec(("city_name",), ("pos",), chunk="pos div 100000")


@job
def regular_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample reports to hourly counts and mean measures per city, filling empty hours with 0."""
    reports = read_distinct(
        spark, data_dir, "incidents", "city_name", *INCIDENT_MEASURES
    )
    series = resample_series(
        reports, ["city_name"], "incident_date", TimeGranularity.HOUR, INCIDENT_MEASURES
    )
    return series.withColumnsRenamed(HOURLY_COLUMN_RENAMES)


@job
def event_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the ``events`` table to a single gap-free hourly series of counts and mean values."""
    events = read_table(spark, data_dir, "events").where("ts IS NOT NULL")
    events = events.select("ts", finite_or_null(col("value")).alias("mean_value"))
    hours = resample_series(events, [], "ts", TimeGranularity.HOUR, ["mean_value"])
    pos = (
        TimeGranularity.HOUR.number("bucket")
        - hours.select(TimeGranularity.HOUR.number(F.min("bucket"))).scalar()
    )
    return hours.select(
        col("bucket").alias("hour_start"),
        pos.cast("long").alias("pos"),
        col("n").alias("n_events"),
        "mean_value",
    )


@job
def road_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing roads, then resample reports to a gap-free daily series per city and road."""
    keys = ["city_name", "road"]
    measures = ["length_in_meters", "delay_in_seconds"]
    reports = read_distinct(
        spark,
        data_dir,
        "incidents",
        "city_name",
        "to_road",
        "affected_roads",
        *measures,
    )
    road_reports = (
        fill_missing_roads(reports)
        .withColumnRenamed("affected_roads", "road")
        .where("road != ''")
    )
    series = resample_series(
        road_reports,
        keys,
        "incident_date",
        TimeGranularity.DAY,
        measures,
        own_spans=True,
    )
    return series.withColumnsRenamed({"bucket": "report_day", "n": "n_incidents"})


@job
def incident_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report its zero-based position in time order, both globally and within its city."""
    reports = with_positions(
        read_distinct(spark, data_dir, "incidents", "city_name"), GLOBAL_REPORT_SERIES
    )
    return with_positions(
        reports.drop("length"), CITY_REPORT_SERIES, "city_pos", "city_length"
    )


@job
def long_series_windows(
    spark: SparkSession, data_dir: str, steps: int = 12
) -> DataFrame:
    """Build sliding windows over the delays of all reports, treated as a single time-ordered series."""
    key_columns = ROW_KEYS["incidents"]
    windows = build_sliding_windows(
        _read_delay_series(spark, data_dir),
        [],
        col("y"),
        steps,
        labels=[*key_columns, "y"],
    )
    return windows.select("pos", *key_columns, "x", "y")


@job
def long_series_adf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller unit root test on the time-ordered delays of all reports."""
    return adf_test(_read_delay_series(spark, data_dir), [], "y")


def _read_delay_series(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_distinct(spark, data_dir, "incidents", "delay_in_seconds")
    return with_positions(
        reports.withColumnRenamed("delay_in_seconds", "y").where("y IS NOT NULL"),
        GLOBAL_REPORT_SERIES,
    )
