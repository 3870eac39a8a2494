"""Row positions, running totals and ranks computed without shuffling a whole series to one task.

Each series is split into chunks of consecutive rows. Window functions run within each chunk, one summary row
per chunk propagates aggregates across chunks, and the summaries are joined back on series and chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from lagline.operators.joins import join_group_stats, null_safe_join
from lagline.session import materialize

ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)
PRECEDING_ROWS = (Window.unboundedPreceding, -1)
CUMULATIVE_ROWS = (Window.unboundedPreceding, Window.currentRow)

# For limits up to this many rows per group, Spark computes a partial top-k in each input task before the shuffle.
_PARTIAL_TOP_K = 1000


@dataclass(frozen=True)
class SeriesSpec:
    """Defines how a DataFrame's rows are partitioned and ordered into series.

    Attributes:
        keys: Columns that identify a series; empty for a single global series.
        order: Columns that order a series. They must be unique within it.
        chunk: A SQL expression that is non-decreasing along ``order``, with a bounded number of rows per
            value. If omitted, chunks are sampled range partitions, which works for any data but requires a sort.
        bounded: Whether every series is guaranteed to be short, making chunking unnecessary.
        null_keys: Whether a key can be null.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    chunk: str | None = None
    bounded: bool = False
    null_keys: bool = True


class WindowAggregate(NamedTuple):
    """A ``sum``, ``min`` or ``max`` over the ``ALL_ROWS``, ``PRECEDING_ROWS`` or ``CUMULATIVE_ROWS`` window frame."""

    how: str
    value: Column
    rows: tuple[int, int] = ALL_ROWS

    def aggregate(self) -> Column:
        return call_function(self.how, self.value)

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys)
        if self.rows != ALL_ROWS:
            window = window.orderBy(*order).rowsBetween(*self.rows)
        return self.aggregate().over(window)

    def merged(self, left: Column, right: Column) -> Column:
        if self.how == "sum":
            return coalesce(left + right, left, right)
        return least(left, right) if self.how == "min" else greatest(left, right)


def range_partition(df: DataFrame, series: SeriesSpec) -> tuple[DataFrame, SeriesSpec]:
    """Sort rows into evenly sized range partitions, regardless of key or time skew.

    Adds ``_range`` and ``_row``, which increments within a partition. Partition boundaries are sampled, so the
    result is materialized to keep them stable across task retries.
    """
    sort_cols = [*series.keys, *series.order]
    partitioned_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    partitioned_df = partitioned_df.withColumns(
        {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    )
    return materialize(partitioned_df), replace(series, chunk="_range")


def with_window_aggregates(
    df: DataFrame, series: SeriesSpec, **aggregates: WindowAggregate
) -> DataFrame:
    """Add one column per :class:`WindowAggregate`. Nulls are ignored, and an aggregate over no values is null."""
    if series.bounded:
        return df.withColumns(
            {
                name: agg.over(series.keys, series.order)
                for name, agg in aggregates.items()
            }
        )
    if series.chunk is None:
        return with_window_aggregates(*range_partition(df, series), **aggregates).drop(
            "_range", "_row"
        )

    chunk_keys = [*series.keys, "_chunk"]
    chunked_df = df.withColumn("_chunk", expr(series.chunk))
    partial_aggs = []
    cross_chunk_cols = {}
    local_cols = {}
    output_cols = []
    for name, agg in aggregates.items():
        cross_chunk_name = f"_outside_{name}"
        local_name = f"_inside_{name}"
        partial_aggs.append(agg.aggregate().alias(cross_chunk_name))
        cross_chunk_agg = WindowAggregate(
            agg.how,
            col(cross_chunk_name),
            ALL_ROWS if agg.rows == ALL_ROWS else PRECEDING_ROWS,
        )
        cross_chunk_cols[cross_chunk_name] = cross_chunk_agg.over(
            series.keys, ["_chunk"]
        )
        if agg.rows == ALL_ROWS:
            output_cols.append(col(cross_chunk_name).alias(name))
        else:
            local_cols[local_name] = agg.over(chunk_keys, series.order)
            output_cols.append(
                agg.merged(col(cross_chunk_name), col(local_name)).alias(name)
            )
    summary_df = (
        chunked_df.groupBy(*chunk_keys).agg(*partial_aggs).withColumns(cross_chunk_cols)
    )
    joined_df = null_safe_join(
        chunked_df.withColumns(local_cols),
        summary_df,
        chunk_keys,
        null_keys=series.null_keys,
    )
    return joined_df.select(*df.columns, *output_cols)


def with_positions(
    df: DataFrame, series: SeriesSpec, pos_col: str = "pos", length_col: str = "length"
) -> DataFrame:
    """Add each row's zero-based position in its series, and the length of that series."""
    if not series.bounded and series.chunk is None:
        return _with_positions_by_range(df, series, pos_col, length_col)
    one = lit(1)
    numbered_df = with_window_aggregates(
        df,
        series,
        **{
            pos_col: WindowAggregate("sum", one, CUMULATIVE_ROWS),
            length_col: WindowAggregate("sum", one),
        },
    )
    return numbered_df.withColumn(pos_col, col(pos_col) - 1)


def _with_positions_by_range(
    df: DataFrame, series: SeriesSpec, pos_col: str, length_col: str
) -> DataFrame:
    """Compute each position as the row's id within its sorted range partition plus a per-range offset."""
    partitioned_df, _ = range_partition(df, series)
    range_keys = [*series.keys, "_range"]
    range_stats_df = partitioned_df.groupBy(*range_keys).agg(
        count("*").alias("_size"), F.min("_row").alias("_first")
    )
    if series.keys:
        size = col("_size")
        cumulative_size = WindowAggregate("sum", size, CUMULATIVE_ROWS).over(
            series.keys, ["_range"]
        )
        offsets = range_stats_df.select(
            *range_keys,
            (cumulative_size - size - col("_first")).alias("_shift"),
            WindowAggregate("sum", size).over(series.keys, []).alias(length_col),
        )
        partitioned_df = null_safe_join(
            partitioned_df, offsets, range_keys, null_keys=series.null_keys
        )
    else:
        # A single series has one summary row per partition, few enough to inline in the plan as literals.
        range_stats = sorted(range_stats_df.collect())
        starts = list(accumulate((row["_size"] for row in range_stats), initial=0))
        offset_by_range = {
            row["_range"]: start - row["_first"]
            for row, start in zip(range_stats, starts)
        }
        offsets = ", ".join(
            f"{offset_by_range.get(range_id, 0)}L"
            for range_id in range(max(offset_by_range, default=0) + 1)
        )
        partitioned_df = partitioned_df.selectExpr(
            "*",
            f"array({offsets})[_range] AS _shift",
            f"{starts[-1]}L AS `{length_col}`",
        )
    return partitioned_df.select(
        *df.columns, expr("_row + _shift").alias(pos_col), length_col
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], score: Column, rank_col: str
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows with a lower score, so ties share a rank."""
    scored_df = materialize(df.withColumn("_score", score))
    counts_df = scored_df.groupBy(*keys, "_score").count()
    counts_df = with_window_aggregates(
        counts_df,
        SeriesSpec(tuple(keys), ("_score",)),
        _lower=WindowAggregate("sum", col("count"), PRECEDING_ROWS),
    )
    ranks_df = counts_df.select(
        *keys, "_score", expr("int(coalesce(_lower, 0) + 1)").alias(rank_col)
    )
    return join_group_stats(scored_df, ranks_df, [*keys, "_score"]).drop("_score")


def in_slice(start: int | None = None, stop: int | None = None) -> Column:
    """Return a predicate on ``pos`` and ``length`` for ``series[start:stop]``. Negative bounds count from the end."""

    def resolve_bound(bound: int) -> Column:
        return col("length") + bound if bound < 0 else lit(bound)

    start_condition = col("pos") >= resolve_bound(start or 0)
    return (
        start_condition
        if stop is None
        else start_condition & (col("pos") < resolve_bound(stop))
    )


def slice_rows(
    df: DataFrame, series: SeriesSpec, start: int | None = None, stop: int | None = None
) -> DataFrame:
    """Return rows ``[start:stop]`` of each series."""
    return with_positions(df, series).where(in_slice(start, stop)).select(*df.columns)


def head_rows(
    df: DataFrame, series: SeriesSpec, n: int, distinct: bool = False
) -> DataFrame:
    """Return the first ``n`` rows of each series. With ``distinct``, duplicate rows are allowed and count once."""
    if n > _PARTIAL_TOP_K:
        return slice_rows(df.distinct() if distinct else df, series, stop=n)
    return top_k_per_group(
        df, series.keys, [asc(column) for column in series.order], n, distinct
    )


def tail_rows(
    df: DataFrame, series: SeriesSpec, n: int, distinct: bool = False
) -> DataFrame:
    """Return the last ``n`` rows of each series. With ``distinct``, duplicate rows are allowed and count once."""
    if n > _PARTIAL_TOP_K:
        return slice_rows(df.distinct() if distinct else df, series, start=-n)
    return top_k_per_group(
        df, series.keys, [desc(column) for column in series.order], n, distinct
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int = 1,
    distinct: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group, for small ``n``. Each input task shuffles only its local top ``n``.

    With ``distinct``, duplicates share a rank, and only the selected rows are deduplicated.
    """
    if not keys and not distinct:
        return df.orderBy(*order).limit(n)
    rank = (dense_rank() if distinct else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    top_df = df.withColumn("_place", rank).where(col("_place") <= n).drop("_place")
    return top_df.distinct() if distinct else top_df
