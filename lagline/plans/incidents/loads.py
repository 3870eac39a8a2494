"""Incremental weekly loads into a persisted hourly incident table.

The table stores sums and counts rather than means, so late-arriving reports can be merged into their hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lagline.functions.times import TimeGranularity, week_start_date, epoch_week
from lagline.operators.cleaning import deduplicate_with_counts, without_nan
from lagline.plans import job
from lagline.schemas import INCIDENT_MEASURES, ROW_KEYS
from lagline.session import materialize_partitioned, resolve_output_dir
from lagline.sources.tables import read_table
from lagline.sources.versioned import VersionedTable

HOUR_KEYS = ("city_name", "hour_start")

_TOTAL_AGGREGATES = {"n_incidents": "count(*)"} | {
    f"{agg_func}_{measure}": f"{agg_func}({measure})"
    for measure in INCIDENT_MEASURES
    for agg_func in ("sum", "count")
}
# Aggregate expressions that merge partial totals for the same city and hour.
MERGE_TOTALS_AGGREGATES = {name: f"sum({name})" for name in _TOTAL_AGGREGATES}


def hour_totals(
    reports: DataFrame, more_keys: Sequence[str] = (), *more: Column
) -> DataFrame:
    """Aggregate reports into sums and counts per city and hour."""
    grouped = reports.groupBy(
        *more_keys,
        "city_name",
        TimeGranularity.HOUR.floor("incident_date").alias("hour_start"),
    )
    return grouped.agg(
        *(expr(f"{agg_sql} AS {name}") for name, agg_sql in _TOTAL_AGGREGATES.items()),
        *more,
    )


def totals_to_means(totals_df: DataFrame, *more: str) -> DataFrame:
    """Convert :func:`hour_totals` output to hourly incident counts and means. A mean with no values defaults to 0."""
    mean_exprs = (
        f"coalesce(try_divide(sum_{name}, count_{name}), 0) AS {name}"
        for name in INCIDENT_MEASURES
    )
    return totals_df.selectExpr(*HOUR_KEYS, "n_incidents", *mean_exprs, *more)


@job
def hourly_series_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Upsert reports into ``hourly_incidents`` by arrival week, and return the hourly counts and means.

    A late-arriving report updates the hour it occurred in. Each load is one table version with its own totals.
    A week is loaded only if its source row count exceeds the count already loaded, which needs only a single-column
    scan. An interrupted job therefore resumes at the first unfinished load, and reloading a partial week replaces
    that week's totals. If ``until`` is set, only weeks that ended before that date are loaded.
    """
    incidents_df = read_table(spark, data_dir, "incidents")
    if until is not None:
        incidents_df = incidents_df.where(
            col("received_at") < _week_start(epoch_week(lit(until)))
        )
    incidents_df = incidents_df.withColumn("load", epoch_week("received_at"))
    table_path = f"{resolve_output_dir(spark, output_dir, 'hourly_series_upsert')}/hourly_incidents"
    table = VersionedTable(
        spark,
        table_path,
        _aggregate_totals_by_load(incidents_df).schema,
        ("load", *HOUR_KEYS),
    )

    loaded_row_counts = dict(table.read().groupBy("load").sum("n_rows").collect())
    pending_loads = sorted(
        load
        for load, n_rows in incidents_df.groupBy("load").count().collect()
        if n_rows > loaded_row_counts.get(load, 0)
    )
    if pending_loads:
        pending_df = incidents_df.where(
            (col("received_at") >= _week_start(lit(pending_loads[0])))
            & col("load").isin(pending_loads)
        )
        staged_df = materialize_partitioned(
            _aggregate_totals_by_load(pending_df).hint("rebalance", "load"), "load"
        )
        for load in pending_loads:
            table.append(staged_df.where(col("load") == load), table.next_version)

    total_aggs = (
        expr(f"{agg_sql} AS {name}")
        for name, agg_sql in MERGE_TOTALS_AGGREGATES.items()
    )
    load_range_aggs = week_start_date(F.min("load")).alias(
        "first_load"
    ), week_start_date(F.max("load")).alias("last_load")
    return totals_to_means(
        table.read().groupBy(*HOUR_KEYS).agg(*total_aggs, *load_range_aggs),
        "first_load",
        "last_load",
    )


def _week_start(week: Column) -> Column:
    return week_start_date(week).cast("timestamp_ntz")


def _aggregate_totals_by_load(incidents_df: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_with_counts(
        without_nan(
            incidents_df.select(
                "load", *ROW_KEYS["incidents"], "city_name", *INCIDENT_MEASURES
            )
        )
    )
    return hour_totals(deduplicated_df, ["load"], F.sum("n_copies").alias("n_rows"))
