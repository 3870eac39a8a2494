"""Streaming jobs for incident reports.

A duplicate can arrive arbitrarily late, so the state store retains every report. As a result, a micro-batch
never reads the output tables, and its cost depends only on its own size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, when

from lagline.operators.cleaning import without_nan
from lagline.plans import job
from lagline.plans.incidents.files import CSV_COLUMNS
from lagline.plans.incidents.loads import (
    MERGE_TOTALS_AGGREGATES,
    HOUR_KEYS,
    totals_to_means,
    hour_totals,
)
from lagline.schemas import INCIDENT_CSV_SCHEMA, INCIDENT_MEASURES, ROW_KEYS
from lagline.session import materialize, resolve_output_dir
from lagline.sources.csv_lines import (
    STATUS_OK,
    select_valid_rows,
    parse_lines,
    select_rejected_lines,
)
from lagline.sources.tables import read_stream
from lagline.sources.versioned import VersionedTable
from lagline.streaming.runner import create_append_writer, run_available_now


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task; an aggregation combines them map-side.
    The batch timestamp is checkpointed, so a replayed micro-batch marks the same rows as new.
    """
    timestamped = stream.withColumn("_batch", current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    return flagged.where("_is_new").drop("_is_new")


@job
def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incident CSV lines incrementally and return the received, rejected and stored counts per city.

    One query appends deduplicated reports to ``reports``. A second, stateless query appends malformed lines to
    ``quarantine`` and line counts to ``tallies``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_csv_ingest")
    lines = parse_lines(
        read_stream(spark, data_dir, "incident_lines"), INCIDENT_CSV_SCHEMA
    )
    new_reports = deduplicate_stream(
        select_valid_rows(lines).select("city_name", *CSV_COLUMNS)
    )
    reports = VersionedTable(spark, f"{job_dir}/reports", new_reports.schema)
    run_available_now(spark, create_append_writer(reports, new_reports), job_dir)

    statuses = lines.drop(*CSV_COLUMNS).withColumn(
        "raw_line", when(col("status") != STATUS_OK, col("raw_line"))
    )
    quarantine = VersionedTable(
        spark, f"{job_dir}/quarantine", select_rejected_lines(statuses).schema
    )
    line_counts = VersionedTable(
        spark, f"{job_dir}/tallies", _count_lines_by_city(statuses).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        quarantine.append(select_rejected_lines(batch_df), batch_id)
        line_counts.append(_count_lines_by_city(batch_df), batch_id)

    run_available_now(
        spark, statuses.writeStream.foreachBatch(write_batch), line_counts.path
    )
    combined = line_counts.read().unionByName(
        reports.read().select("city_name", "incident_date"), allowMissingColumns=True
    )
    return combined.groupBy("city_name").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_rejected").alias("n_rejected"),
        count("incident_date").alias("n_stored"),
        F.min("incident_date").alias("first_report"),
        F.max("incident_date").alias("last_report"),
    )


@job
def stream_hourly_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts and means per city and hour from a stream with duplicate and late-arriving reports.

    Each micro-batch adds the totals of its new reports to ``hourly_incidents``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_hourly_rollup")
    incidents = read_stream(spark, data_dir, "incidents").select(
        *ROW_KEYS["incidents"], "city_name", *INCIDENT_MEASURES
    )
    rollup = VersionedTable(
        spark,
        f"{job_dir}/hourly_incidents",
        hour_totals(incidents).schema,
        HOUR_KEYS,
        MERGE_TOTALS_AGGREGATES,
    )
    run_available_now(
        spark,
        create_append_writer(
            rollup, deduplicate_stream(without_nan(incidents)), hour_totals
        ),
        job_dir,
    )
    return totals_to_means(rollup.read())


def _count_lines_by_city(lines: DataFrame) -> DataFrame:
    counts = count("*").alias("n_lines"), count_if(col("status") != STATUS_OK).alias(
        "n_rejected"
    )
    return lines.groupBy("city_name").agg(*counts)
