"""Exact quantiles, box plot statistics and outlier fences.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead counts
the values, range-partitions the counts, and derives each quantile from their cumulative sum.
The p-quantile of n sorted values lies at position p(n-1), with linear interpolation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    struct,
    when,
)

from lagline.functions.numbers import round_half_even
from lagline.operators.joins import join_group_stats
from lagline.operators.ordering import (
    CUMULATIVE_ROWS,
    SeriesSpec,
    WindowAggregate,
    range_partition,
    with_window_aggregates,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
SUMMARY_COLUMNS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")
BOX_COLUMNS = ("n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")

# This accuracy limits the relative rank error of an approximate quantile to 0.05%.
SKETCH_ACCURACY = 2000


def iqr_fences(multiplier: float = IQR_MULTIPLIER) -> tuple[Column, Column]:
    """Return the lower and upper outlier fences, computed from the ``q1`` and ``q3`` columns."""
    return expr(f"q1 - {multiplier}D * (q3 - q1)"), expr(
        f"q3 + {multiplier}D * (q3 - q1)"
    )


def is_within_fences(value: Column, multiplier: float = IQR_MULTIPLIER) -> Column:
    """Check whether a value is within the IQR fences, allowing for floating-point error."""
    low, high = iqr_fences(multiplier)
    return value.between(low - FENCE_TOLERANCE, high + FENCE_TOLERANCE)


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each ``value`` per group as ``weight``, then range-partition and materialize the result.

    Nulls are counted as ``missing`` instead, so all-null groups still appear in downstream results. Any
    subset of the rows is also a valid input to :func:`compute_quantiles`.
    """
    counts = df.groupBy(*keys, "value").agg(
        expr("count(value) AS weight"), expr("count(*) - count(value) AS missing")
    )
    return range_partition(counts, SeriesSpec(tuple(keys), ("value",)))[0].drop("_row")


def value_counts_by_measure(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute :func:`value_counts` for several columns in one pass, with ``measure`` as an extra grouping key."""
    return value_counts(
        df.unpivot(list(keys), list(measures), "measure", "value"), [*keys, "measure"]
    )


def compute_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute ``n``, the named quantiles, min, max and mean per group from :func:`value_counts` output."""
    weight = col("weight")
    series = SeriesSpec(tuple(keys), ("value",), chunk="_range")
    cumulative_counts = with_window_aggregates(
        counts,
        series,
        through=WindowAggregate("sum", weight, CUMULATIVE_ROWS),
        total=WindowAggregate("sum", weight),
    )

    def quantile_expr(probability: float) -> Column:
        lower, upper = (
            f"max(if(through - weight <= {round_fn}({probability}D * (total - 1)), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return expr(
            f"{lower} + ({probability}D * (sum(weight) - 1)) % 1 * ({upper} - {lower})"
        )

    return cumulative_counts.groupBy(*keys).agg(
        F.sum(weight).alias("n"),
        *(
            quantile_expr(probability).alias(name)
            for name, probability in probabilities.items()
        ),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        expr(
            "if(min(value) = max(value), min(value), try_divide(sum(value * weight), sum(weight))) AS mean"
        ),
    )


def with_quartiles(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each group's :func:`compute_quantiles` statistics to its :func:`value_counts` rows."""
    return join_group_stats(counts, compute_quantiles(counts, keys), keys)


def describe_value_counts(
    counts_with_quartiles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``SUMMARY_COLUMNS``, ``BOX_COLUMNS`` and ``n_missing`` per group from :func:`with_quartiles` output."""
    is_inlier = is_within_fences(col("value"))
    inlier_value = when(is_inlier, col("value"))
    return counts_with_quartiles.groupBy(
        *keys, "n", "mean", "min_value", "max_value", *QUARTILES
    ).agg(
        expr(
            "sqrt(try_divide(sum(weight * (value - mean) * (value - mean)), n - 1)) AS std"
        ),
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        F.sum(when(~is_inlier, col("weight")).otherwise(0)).alias("n_outliers"),
        F.sum("missing").alias("n_missing"),
    )


def describe_columns(
    df: DataFrame, series: SeriesSpec, measures: Sequence[str]
) -> DataFrame:
    """Compute ``SUMMARY_COLUMNS``, ``BOX_COLUMNS`` and ``n_missing`` per series and ``measure``.

    Series of bounded length are collected into sorted arrays, which takes one aggregation instead of two passes.
    """
    if series.bounded:
        return _describe_sorted(df, series.keys, measures)
    keys = [*series.keys, "measure"]
    return describe_value_counts(
        with_quartiles(value_counts_by_measure(df, series.keys, measures), keys), keys
    )


def _describe_sorted(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    def quantile_sql(probability: float) -> str:
        lower, upper = (
            f"get(sorted, int({round_fn}({probability}D * (n - 1))))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({probability}D * (n - 1)) % 1 * ({upper} - {lower})"

    def aggregate_measures(sql_template: str) -> Column:
        return expr(
            "array("
            + ", ".join(sql_template.format(f"double(`{name}`)") for name in measures)
            + ")"
        )

    grouped = df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        aggregate_measures("struct(avg({0}) AS mean, stddev_samp({0}) AS std)").alias(
            "moments"
        ),
        aggregate_measures("sort_array(collect_list({0}))").alias("columns"),
    )
    low, high = iqr_fences()
    return (
        grouped.select(
            *keys,
            "n_rows",
            "moments",
            posexplode_outer("columns").alias("number", "sorted"),
        )
        .selectExpr("*", "bigint(size(sorted)) AS n")
        .selectExpr(
            "*",
            *(
                f"{quantile_sql(probability)} AS {name}"
                for name, probability in QUARTILES.items()
            ),
        )
        .withColumn("measure", lit(list(measures))[col("number")])
        .withColumn(
            "fence",
            struct(
                (low - FENCE_TOLERANCE).alias("low"),
                (high + FENCE_TOLERANCE).alias("high"),
            ),
        )
        .withColumn(
            "inliers", expr("filter(sorted, v -> v >= fence.low AND v <= fence.high)")
        )
        .selectExpr(
            *keys,
            "measure",
            "n",
            "moments[number].mean AS mean",
            "array_min(sorted) AS min_value",
            "array_max(sorted) AS max_value",
            *QUARTILES,
            "moments[number].std AS std",
            "array_min(inliers) AS whisker_low",
            "array_max(inliers) AS whisker_high",
            "n - size(inliers) AS n_outliers",
            "n_rows - n AS n_missing",
        )
    )


def iqr_filter(
    df: DataFrame, keys: Sequence[str], column: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Drop nulls and outliers, and add each group's IQR fences as ``low_fence`` and ``high_fence``."""
    non_null_df = df.where(col(column).isNotNull())
    counts = value_counts_by_measure(non_null_df, keys, [column])
    quartiles = compute_quantiles(counts, [*keys, "measure"]).select(*keys, "q1", "q3")
    low, high = iqr_fences(multiplier)
    inliers_df = join_group_stats(non_null_df, quartiles, keys).where(
        is_within_fences(col(column), multiplier)
    )
    return inliers_df.select(
        *df.columns, low.alias("low_fence"), high.alias("high_fence")
    )


def compute_approx_quartiles(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the exact count ``n`` and approximate quartiles per group and ``measure``.

    Uses a mergeable sketch, so only one pass is needed.
    """
    probabilities_sql = ", ".join(
        f"{probability}D" for probability in QUARTILES.values()
    )
    structs_sql = ", ".join(
        f"""struct('{name}' AS measure, count(`{name}`) AS n,
                   approx_percentile(double(`{name}`), array({probabilities_sql}), {SKETCH_ACCURACY}) AS estimates)"""
        for name in measures
    )
    grouped = df.groupBy(*keys).agg(expr(f"array({structs_sql})").alias("_columns"))
    estimates = (
        get("estimates", index).alias(name) for index, name in enumerate(QUARTILES)
    )
    return grouped.select(*keys, inline_outer("_columns")).select(
        *keys, "measure", "n", *estimates
    )


def round_summary(summary: DataFrame, digits: int = 2) -> DataFrame:
    """Round every double column for display, using half-to-even rounding."""
    double_columns = [name for name, dtype in summary.dtypes if dtype == "double"]
    return summary.withColumns(
        {name: round_half_even(col(name), digits) for name in double_columns}
    )
