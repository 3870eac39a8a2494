"""Data profiling: null counts, duplicate counts, category distributions and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    when,
)

from lagline.functions.numbers import rounded_percentage
from lagline.operators.ordering import (
    SeriesSpec,
    WindowAggregate,
    in_slice,
    with_window_aggregates,
)

EDGE_TOLERANCE = 1e-9


def profile_table(deduplicated_df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, and its row, non-null, duplicate and null counts.

    ``deduplicated_df`` is the output of ``deduplicate_with_counts``. ``n_in_duplicates`` counts non-null values
    in all duplicated rows, including first occurrences; ``n_missing`` counts nulls after deduplication.
    """
    column_stats_sql = ", ".join(
        f"""struct(
            '{name}' AS column_name,
            '{dtype}' AS data_type,
            coalesce(sum(n_copies), 0) AS n_rows,
            coalesce(sum(nvl2(`{name}`, n_copies, 0)), 0) AS n_non_null,
            coalesce(sum(if(`{name}` IS NOT NULL AND n_copies > 1, n_copies, 0)), 0) AS n_in_duplicates,
            count(*) AS n_distinct_rows,
            count(*) - count(`{name}`) AS n_missing)"""
        for name, dtype in deduplicated_df.drop("n_copies").dtypes
    )
    profile_df = deduplicated_df.selectExpr(
        f"array({column_stats_sql}) AS columns"
    ).select(inline("columns"))
    return profile_df.withColumn("has_nulls", col("n_missing") > 0)


def profile_missing_by_category(
    df: DataFrame, column: str, category_col: str
) -> DataFrame:
    """For the ``n`` rows of each category where ``column`` is null, count the non-null values per column."""
    profiled_cols = [name for name in df.columns if name != category_col]
    non_null_counts_sql = ", ".join(
        f"struct('{name}' AS column_name, count(`{name}`) AS n_non_null)"
        for name in profiled_cols
    )
    return (
        df.where(col(column).isNull() & col(category_col).isNotNull())
        .groupBy(category_col)
        .agg(
            count("*").alias("n"),
            expr(f"array({non_null_counts_sql})").alias("_filled"),
        )
        .select(category_col, "n", inline("_filled"))
        .select(category_col, "column_name", "n", "n_non_null")
    )


def compute_category_shares(
    df: DataFrame, keys: Sequence[str], column: str, categories: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` of each ``category`` per group, and its percentage of the total over ``categories``."""
    counts = [count_if(col(column) == category) for category in categories]
    counts_df = df.groupBy(*keys).agg(
        array(*counts).alias("_counts"), sum(counts).alias("_listed")
    )
    return counts_df.select(
        *keys, "_listed", posexplode("_counts").alias("list_pos", "n")
    ).select(
        *keys,
        lit(list(categories))[col("list_pos")].alias("category"),
        "list_pos",
        "n",
        rounded_percentage(col("n"), col("_listed")).alias("share_percent"),
    )


def compute_histogram(
    df: DataFrame, series: SeriesSpec, column: str, bins: int = 10
) -> DataFrame:
    """Return counts ``n`` in equal-width bins between each series' minimum and maximum, including empty bins.

    The last bin includes its upper edge, and the range of a constant series is padded by 0.5 on each side.
    """
    value = col(column)
    bounds_df = with_window_aggregates(
        df.where(value.isNotNull()),
        series,
        _min=WindowAggregate("min", value),
        _max=WindowAggregate("max", value),
    )
    padding_sql = "if(_min = _max, 0.5D, 0D)"
    bounds_df = bounds_df.selectExpr(
        "*",
        f"_min - {padding_sql} AS _low",
        f"_max - _min + 2 * {padding_sql} AS _span",
    )
    bin_no_sql = f"least(floor((`{column}` - _low + {EDGE_TOLERANCE}D) * {bins} / _span), {bins - 1})"
    counts_sql = ", ".join(f"count_if(_bin = {bin_no})" for bin_no in range(bins))
    return (
        bounds_df.withColumn("_bin", expr(bin_no_sql))
        .groupBy(*series.keys, "_low", "_span")
        .agg(expr(f"array({counts_sql})").alias("_counts"))
        .select("*", posexplode("_counts").alias("bin_no", "n"))
        .select(
            *series.keys,
            "bin_no",
            expr(f"_low + bin_no * _span / {bins}").alias("bin_low"),
            expr(f"_low + (bin_no + 1) * _span / {bins}").alias("bin_high"),
            "n",
        )
    )


def head_tail_mean_aggregates(column: str, n: int) -> list[Column]:
    """Return aggregates for the means of the first and last ``n`` values. Requires ``pos`` and ``length`` columns.

    Each sum is divided by ``n``, so missing values count as zero. ``head_n`` and ``tail_n`` give the non-null counts.
    """
    aggregates = []
    for prefix, condition in (("head", in_slice(stop=n)), ("tail", in_slice(start=-n))):
        value = when(condition, col(column))
        mean = coalesce(F.sum(value), lit(0.0)) / n
        aggregates += [mean.alias(f"{prefix}_mean"), count(value).alias(f"{prefix}_n")]
    return aggregates
