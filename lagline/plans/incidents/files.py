"""Ingest CSV exports of incident reports into typed tables and hourly training sets.

By default, the jobs read raw CSV lines from the ``incident_lines`` table. If ``csv_files`` is set, they read
the CSV files in ``data_dir`` instead and use the file name up to the first dot as the city. If a file's
header has unexpected column names or order, the entire file is quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, when

from lagline.functions.times import TimeGranularity, epoch_day
from lagline.operators.joins import join_group_stats
from lagline.operators.resample import resample_series
from lagline.operators.splits import TEST, TRAIN
from lagline.plans import job
from lagline.plans.hourly.samples import HOLDOUT_HOURS, write_train_test_csv
from lagline.plans.incidents.series import HOURLY_COLUMN_RENAMES
from lagline.schemas import (
    INCIDENT_CSV_SCHEMA,
    INCIDENT_MEASURES,
    INCIDENT_TEXT_COLUMNS,
)
from lagline.session import materialize, resolve_output_dir
from lagline.sources.csv_lines import (
    select_valid_rows,
    infer_types,
    parse_and_quarantine,
    read_lines,
    with_header_check,
)
from lagline.sources.tables import read_table, write_table

CSV_COLUMNS = ("incident_date", *INCIDENT_TEXT_COLUMNS, *INCIDENT_MEASURES)
# Schema of the training and test sets.
CITY_HOURS_SCHEMA = (
    "city_name string, hour_start timestamp_ntz, n_incidents bigint, "
    + ", ".join(f"{measure} double" for measure in INCIDENT_MEASURES)
)

# The exports start on the evening of their first day and are complete through the end of 2019.
FEED_START_HOUR = 19
FEED_END_TIMESTAMP = "2019-12-31 23:00:00"


@job
def incident_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: bool = False,
) -> DataFrame:
    """Parse incident CSV lines against the schema and return each line's status and typed values.

    Writes valid rows to ``reports``. Invalid lines are written unchanged to ``quarantine`` with a rejection reason.
    """
    output_path = resolve_output_dir(spark, output_dir, "incident_csv_load")
    parsed_df = parse_and_quarantine(
        _read_incident_lines(spark, data_dir, csv_files),
        INCIDENT_CSV_SCHEMA,
        output_path,
    )
    write_table(select_valid_rows(parsed_df), output_path, "reports")
    return parsed_df.drop("raw_line")


@job
def infer_csv_types(
    spark: SparkSession, data_dir: str, csv_files: bool = False
) -> DataFrame:
    """Infer the column types of each incident file, to find files that would load differently without a schema."""
    return infer_types(_read_incident_lines(spark, data_dir, csv_files), CSV_COLUMNS)


@job
def incident_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_hour: str | None = None,
    last_hour: str = FEED_END_TIMESTAMP,
    csv_files: bool = False,
) -> DataFrame:
    """Resample incident CSV lines into gap-filled hourly series per city, split into training and test sets.

    The calendar runs from ``first_hour`` (default: 19:00 on the day of the earliest report) to
    ``last_hour``. Writes or overwrites ``quarantine`` and the ``training_set`` and ``test_set`` CSV directories.
    """
    output_path = resolve_output_dir(spark, output_dir, "incident_etl")
    valid_df = select_valid_rows(
        parse_and_quarantine(
            _read_incident_lines(spark, data_dir, csv_files),
            INCIDENT_CSV_SCHEMA,
            output_path,
        )
    )

    last_epoch_hour = TimeGranularity.HOUR.number(lit(last_hour).cast("timestamp_ntz"))
    first_epoch_hour = epoch_day(F.min("earliest")) * 24 + FEED_START_HOUR
    if first_hour is not None:
        first_epoch_hour = F.min(
            TimeGranularity.HOUR.number(lit(first_hour).cast("timestamp_ntz"))
        )
    cities_df = valid_df.groupBy("city_name").agg(
        F.min("incident_date").alias("earliest")
    )
    bounds_df = join_group_stats(
        cities_df.select("city_name"),
        cities_df.select(
            first_epoch_hour.alias("first"), last_epoch_hour.alias("last")
        ),
        [],
    )

    reports_df = valid_df.select("city_name", *CSV_COLUMNS).distinct()
    hourly_df = resample_series(
        reports_df,
        ["city_name"],
        "incident_date",
        TimeGranularity.HOUR,
        INCIDENT_MEASURES,
        bounds_df,
    )
    split = when(
        col("bucket") > TimeGranularity.HOUR.start(last_epoch_hour - HOLDOUT_HOURS),
        TEST,
    ).otherwise(TRAIN)
    series_df = materialize(
        hourly_df.withColumn("split", split).withColumnsRenamed(HOURLY_COLUMN_RENAMES)
    )
    write_train_test_csv(series_df, "city_name", output_path)
    return series_df


def _read_incident_lines(
    spark: SparkSession, data_dir: str, csv_files: bool
) -> DataFrame:
    if not csv_files:
        return read_table(spark, data_dir, "incident_lines")
    city = substring_index("file_name", ".", 1).alias("city_name")
    return with_header_check(
        read_lines(spark, data_dir).select("file_id", "line_no", city, "raw_line"),
        CSV_COLUMNS,
    )
