"""Data quality checks and cleaning for the incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lagline.operators.cleaning import (
    deduplicate_with_counts,
    impute_from_pattern,
    without_nan,
)
from lagline.operators.ordering import SeriesSpec, head_rows, tail_rows
from lagline.operators.profiling import profile_missing_by_category, profile_table
from lagline.operators.resample import compute_time_coverage
from lagline.plans import job
from lagline.schemas import ROW_KEYS
from lagline.session import run_concurrently, materialize
from lagline.sources.tables import read_distinct, read_table

# Matches a national road code, such as N612.
ROAD_CODE_PATTERN = "N[0-9]+"


def fill_missing_roads(reports_df: DataFrame) -> DataFrame:
    """Fill a null ``affected_roads`` with the first road code in ``to_road``, and add ``road_source``."""
    return impute_from_pattern(
        reports_df, "affected_roads", "to_road", ROAD_CODE_PATTERN, origin="road_source"
    )


@job
def incident_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview a feed by returning each city's earliest (``head``) and latest (``tail``) reports."""
    reports_df = without_nan(read_table(spark, data_dir, "incidents"))
    city_spec = SeriesSpec(("city_name",), ("incident_date", "incident_id"))
    head_df = head_rows(reports_df, city_spec, rows, distinct=True).withColumn(
        "edge", lit("head")
    )
    return head_df.union(
        tail_rows(reports_df, city_spec, rows, distinct=True).withColumn(
            "edge", lit("tail")
        )
    )


@job
def dedupe_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports and record each report's number of occurrences in ``n_copies``."""
    return deduplicate_with_counts(
        without_nan(read_table(spark, data_dir, "incidents"))
    )


@job
def incident_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw incidents: its data type and non-null, duplicate and missing value counts.

    Raises ``ValueError`` if duplicate keys remain after exact duplicates are removed, because the other jobs
    identify reports by ID and timestamp alone.
    """
    profile_df, n_reports = run_concurrently(
        spark,
        lambda: materialize(profile_table(dedupe_incidents(spark, data_dir))),
        read_distinct(spark, data_dir, "incidents", *ROW_KEYS["incidents"]).count,
    )
    n_key_duplicates = profile_df.first().n_distinct_rows - n_reports
    if n_key_duplicates:
        raise ValueError(
            f"reports still appear more than once without identical rows; {n_key_duplicates} rows are surplus"
        )
    return profile_df


@job
def recover_affected_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing affected roads from the road code in each report's destination text."""
    return fill_missing_roads(
        read_distinct(spark, data_dir, "incidents", "to_road", "affected_roads")
    )


@job
def missing_roads_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports with no affected road per category, along with the other columns they populate."""
    reports_df = read_distinct(spark, data_dir, "incidents")
    counts_df = profile_missing_by_category(
        reports_df, "affected_roads", "incident_category_desc"
    )
    return counts_df.withColumnRenamed("n", "n_reports")


@job
def city_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's first and last report dates and the number of hours in between with no reports."""
    reports_df = read_distinct(spark, data_dir, "incidents", "city_name")
    return compute_time_coverage(
        reports_df, ["city_name"], "incident_date"
    ).withColumnRenamed("n", "n_reports")
