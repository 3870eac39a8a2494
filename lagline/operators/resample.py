"""Resample events into regular, gap-free time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, hour, to_date

from lagline.functions.times import TimeGranularity
from lagline.operators.joins import join_group_stats, null_safe_join
from lagline.session import materialize, repartition_for_compute

_SPAN_CHUNK_SIZE = 4096


def explode_spans(spans: DataFrame, output_column: str) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, stored in ``output_column``.

    Spans are split into chunks and repartitioned before they are exploded, so a very long span does
    not end up in a single array or task. Empty spans produce no rows.
    """
    chunks = spans.where("first <= last").withColumn(
        "first",
        explode(expr(f"sequence(bigint(first), bigint(last), {_SPAN_CHUNK_SIZE}L)")),
    )
    indices = explode(
        expr(f"sequence(first, least(first + {_SPAN_CHUNK_SIZE - 1}, last))")
    )
    return (
        repartition_for_compute(chunks, *chunks.columns)
        .withColumn(output_column, indices)
        .drop("first", "last")
    )


def get_time_bounds(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    granularity: TimeGranularity,
) -> DataFrame:
    """Return the ``first`` and ``last`` bucket index of each series."""
    return events.groupBy(*keys).agg(
        granularity.number(F.min(time_column)).alias("first"),
        granularity.number(F.max(time_column)).alias("last"),
    )


def to_global_bounds(bounds: DataFrame) -> DataFrame:
    """Replace each series' bounds with the bounds of the whole table."""
    global_bounds = bounds.selectExpr("min(first) AS first", "max(last) AS last")
    return join_group_stats(bounds.drop("first", "last"), global_bounds, [])


def build_calendar(
    bounds: DataFrame, granularity: TimeGranularity, output_column: str
) -> DataFrame:
    """Generate one row per time bucket within each series' inclusive bounds."""
    return explode_spans(bounds, output_column).withColumn(
        output_column, granularity.start(col(output_column))
    )


def join_to_calendar(
    calendar_df: DataFrame, facts: DataFrame, fill: float | dict = 0
) -> DataFrame:
    """Left join facts to a calendar and fill nulls, dropping facts outside the calendar.

    ``facts`` must already have at most one row per series and bucket.
    """
    joined = null_safe_join(calendar_df, facts, calendar_df.columns, "left")
    return joined.fillna(
        fill, [name for name in facts.columns if name not in calendar_df.columns]
    )


def aggregate_by_bucket(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    granularity: TimeGranularity,
    measures: Sequence[str],
) -> DataFrame:
    """Compute the event count ``n`` and the mean of each measure per series and non-empty ``bucket``."""
    grouped = events.groupBy(*keys, granularity.floor(time_column).alias("bucket"))
    return grouped.agg(
        count("*").alias("n"), *(avg(measure).alias(measure) for measure in measures)
    )


def resample_series(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    granularity: TimeGranularity,
    measures: Sequence[str],
    bounds: DataFrame | None = None,
    fill: float | dict = 0,
    own_spans: bool = False,
) -> DataFrame:
    """Aggregate like :func:`aggregate_by_bucket`, but return exactly one row per series and calendar bucket.

    ``bounds`` has the schema returned by :func:`get_time_bounds`. By default all series share the whole table's
    time range; with ``own_spans`` each uses its own. Null means are replaced with ``fill``, either a single
    number or one per measure. The events are scanned once: the calendar is derived from the aggregated rows
    and then joined back to them.
    """
    aggregated = aggregate_by_bucket(events, keys, time_column, granularity, measures)
    if bounds is None:
        aggregated = materialize(aggregated)
        bounds = get_time_bounds(aggregated, keys, "bucket", granularity)
        bounds = to_global_bounds(bounds) if keys and not own_spans else bounds
    fill_values = fill if isinstance(fill, dict) else dict.fromkeys(measures, fill)
    return join_to_calendar(
        build_calendar(bounds, granularity, "bucket"),
        aggregated,
        fill_values | {"n": 0},
    ).select(*aggregated.columns)


def compute_time_coverage(
    events: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Compute each series' event count ``n``, first and last day, and number of active and empty hours."""
    hourly_counts = events.groupBy(
        *keys, to_date(time_column).alias("_day"), hour(time_column)
    ).count()
    return hourly_counts.groupBy(*keys).agg(
        F.sum("count").alias("n"),
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
        count("*").alias("n_active_hours"),
        expr("24L * (datediff(max(_day), min(_day)) + 1) - count(*)").alias(
            "n_empty_hours"
        ),
    )
