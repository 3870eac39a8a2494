"""Data quality, distribution and trend reports for each zone's temperatures, plus their chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    regr_slope,
    when,
    year,
)
from pyspark.sql.types import NumericType

from lagline.operators.cleaning import (
    deduplicate_with_counts,
    repeated_rows,
    without_nan,
)
from lagline.operators.ordering import SeriesSpec, in_slice
from lagline.operators.profiling import head_tail_mean_aggregates, profile_table
from lagline.operators.quantiles import (
    BOX_COLUMNS,
    SUMMARY_COLUMNS,
    describe_columns,
    round_summary,
)
from lagline.operators.stationarity import adf_test
from lagline.plans import job
from lagline.plans.temperatures.samples import (
    MONTHLY_SERIES,
    TARGET_COLUMN,
    read_complete_months,
    read_months,
)
from lagline.schemas import TEMPERATURE_MEASURES
from lagline.session import run_concurrently, materialize, resolve_output_dir
from lagline.sources.csv_files import read_csv_series
from lagline.sources.tables import read_distinct, read_table, write_table, write_tables

DECADE_MONTHS = 120
# The (start, stop) positions of the slices plotted for each zone.
SLICES = {"head": (None, 1000), "tail": (-1000, None), "middle": (2000, 3000)}


@job
def temperature_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute missing value counts, summary statistics and quartiles per zone and measure.

    Also writes ``summary`` (rounded to 2 decimals), ``repeated_rows`` and ``box_stats``.
    """
    output_path = resolve_output_dir(spark, output_dir, "temperature_quality_report")
    stats, _ = run_concurrently(
        spark,
        lambda: materialize(
            _describe_months(read_distinct(spark, data_dir, "temperatures"))
        ),
        lambda: write_table(
            repeated_temperature_rows(spark, data_dir), output_path, "repeated_rows"
        ),
    )
    summary = stats.select(
        "zone_id", "measure", "n_rows", "n_missing", *SUMMARY_COLUMNS
    )
    box_stats = stats.select("zone_id", "measure", *BOX_COLUMNS)
    write_tables(
        spark, output_path, summary=round_summary(summary), box_stats=box_stats
    )
    return summary


@job
def temperature_trend_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure each zone's warming by comparing the mean temperature of its first and last ten years.

    Also writes ``box_stats`` with null counts, and each zone's first and last 1,000 averages as ``trend_lines``.
    """
    output_path = resolve_output_dir(spark, output_dir, "temperature_trend_report")
    months = materialize(read_months(spark, data_dir, TEMPERATURE_MEASURES))
    box_stats = _describe_months(months).select(
        "zone_id", "measure", "n_missing", *BOX_COLUMNS
    )
    trend_lines = _select_slices(months, ["head", "tail"]).orderBy(
        "zone_id", "slice_name", "pos"
    )
    write_tables(spark, output_path, box_stats=box_stats, trend_lines=trend_lines)
    return months.groupBy("zone_id").agg(
        count("*").alias("n_rows"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        *head_tail_mean_aggregates(TARGET_COLUMN, DECADE_MONTHS),
    )


@job
def temperature_seasonality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit per-decade linear trends to each zone's annual mean (``level``) and seasonal range (``swing``).

    Only years with an average for all twelve months are included. Their values are written to ``years``.
    """
    months = read_distinct(spark, data_dir, "temperatures", TARGET_COLUMN)
    is_complete = count(TARGET_COLUMN) == 12
    years = months.groupBy("zone_id", year("dt").alias("year")).agg(
        when(is_complete, avg(TARGET_COLUMN)).alias("level"),
        when(is_complete, F.max(TARGET_COLUMN) - F.min(TARGET_COLUMN)).alias("swing"),
    )
    years = materialize(years)
    write_table(
        years.dropna(),
        resolve_output_dir(spark, output_dir, "temperature_seasonality_report"),
        "years",
    )
    complete_year = when(col("level").isNotNull(), col("year"))
    return years.groupBy("zone_id").agg(
        count("level").alias("n_years"),
        F.min(complete_year).alias("first_year"),
        F.max(complete_year).alias("last_year"),
        avg("swing").alias("mean_swing"),
        *(
            (10 * regr_slope(name, "year")).alias(f"{name}_per_decade")
            for name in ("level", "swing")
        ),
    )


@job
def repeated_temperature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose measures all duplicate those of an earlier row in the same zone, regardless of date."""
    temperatures = without_nan(read_table(spark, data_dir, "temperatures"))
    return repeated_rows(temperatures, MONTHLY_SERIES, TEMPERATURE_MEASURES).select(
        "zone_id", "dt", "copy_no", "first_dt", TARGET_COLUMN
    )


@job
def temperature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outlier counts) per zone and measure."""
    return _describe_months(read_distinct(spark, data_dir, "temperatures")).select(
        "zone_id", "measure", *BOX_COLUMNS
    )


@job
def temperature_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the measures to long format for line charts. Null readings are kept so that charts show gaps."""
    months = read_months(spark, data_dir, TEMPERATURE_MEASURES)
    readings = months.unpivot(
        ["zone_id", "dt", "pos"], list(TEMPERATURE_MEASURES), "measure", "reading"
    )
    return readings.select("zone_id", "dt", "measure", "pos", "reading")


@job
def temperature_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the head, tail and middle slices of each zone's average temperatures by position."""
    return _select_slices(read_months(spark, data_dir, [TARGET_COLUMN]), list(SLICES))


@job
def temperature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw temperatures: its data type and its non-null, duplicate and missing counts."""
    return profile_table(
        deduplicate_with_counts(
            without_nan(read_table(spark, data_dir, "temperatures"))
        )
    )


@job
def temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each measure across all zones, with exact quartiles and box plot statistics."""
    global_series = SeriesSpec((), ("zone_id", "dt"))
    stats = describe_columns(
        read_distinct(spark, data_dir, "temperatures"),
        global_series,
        TEMPERATURE_MEASURES,
    )
    return stats.select(
        "measure",
        "n",
        "n_missing",
        *SUMMARY_COLUMNS,
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


@job
def temperature_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on the average temperatures used to train each zone's forecasters."""
    months = materialize(
        read_complete_months(spark, data_dir).select(
            "zone_id", "pos", "length", TARGET_COLUMN
        )
    )
    return adf_test(months, MONTHLY_SERIES.keys, TARGET_COLUMN)


@job
def series_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column of the CSV files in ``data_dir``. The first column must be the time column."""
    table, series = read_csv_series(spark, data_dir)
    measures = [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]
    readings = table.withColumns({name: col(name).cast("double") for name in measures})
    return describe_columns(readings, series, measures).select(
        "measure", "n", "n_missing", *SUMMARY_COLUMNS
    )


def _describe_months(months: DataFrame) -> DataFrame:
    stats = describe_columns(months, MONTHLY_SERIES, TEMPERATURE_MEASURES)
    return stats.withColumn("n_rows", expr("n + n_missing"))


def _select_slices(months: DataFrame, slice_names: Sequence[str]) -> DataFrame:
    slice_label = explode(
        array(*(when(in_slice(*SLICES[name]), name) for name in slice_names))
    )
    labelled_rows = months.select(
        "zone_id", slice_label.alias("slice_name"), "pos", "dt", TARGET_COLUMN
    )
    return labelled_rows.where("slice_name IS NOT NULL")
