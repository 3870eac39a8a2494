"""Min-max scalers, fitted per series and column.

During a job, a column's scaler is stored on each row as ``<column>_min`` and ``<column>_max``.
When persisted, it is a row of a scaler table: the keys, ``column_name``, ``data_min``, ``data_max``, and the
target range ``lo`` to ``hi``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from lagline.functions.numbers import UNIT_RANGE, minmax_scale, minmax_unscale
from lagline.operators.joins import join_group_stats
from lagline.operators.ordering import (
    SeriesSpec,
    WindowAggregate,
    with_window_aggregates,
)


def bound_column_names(*columns: str) -> list[str]:
    """Return the names of the min and max bound columns for the given columns."""
    return [f"{column}_{agg_name}" for column in columns for agg_name in ("min", "max")]


def bound_aggregates(*columns: str) -> list[Column]:
    """Return min and max aggregates for the given columns, aliased to match :func:`bound_column_names`."""
    return [
        expr(f"{agg_name}(`{column}`) AS `{column}_{agg_name}`")
        for column in columns
        for agg_name in ("min", "max")
    ]


def with_scaler_bounds(
    df: DataFrame,
    series: SeriesSpec,
    columns: Sequence[str],
    fit_on: Column | None = None,
) -> DataFrame:
    """Fit scalers on the rows matching ``fit_on``, and add their bounds to every row of each series."""
    aggregates = {}
    for column in columns:
        value = col(column) if fit_on is None else when(fit_on, col(column))
        min_column, max_column = bound_column_names(column)
        aggregates |= {
            min_column: WindowAggregate("min", value),
            max_column: WindowAggregate("max", value),
        }
    return with_window_aggregates(df, series, **aggregates)


def scaled(column: str, to: tuple = UNIT_RANGE) -> Column:
    """Min-max scale a column using its ``<column>_min`` and ``<column>_max`` bounds."""
    return minmax_scale(col(column), *map(col, bound_column_names(column)), to)


def inverse_scale(value: Column, column: str, to: tuple = UNIT_RANGE) -> Column:
    """Convert a scaled value, such as a forecast, back to the units of ``column``."""
    return minmax_unscale(value, *map(col, bound_column_names(column)), to)


def extract_scaler_table(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], to: tuple = UNIT_RANGE
) -> DataFrame:
    """Build a scaler table from the bound columns of ``df``."""
    structs_sql = ", ".join(
        f"struct('{column}' AS column_name, `{column}_min` AS data_min, `{column}_max` AS data_max)"
        for column in columns
    )
    bounds_df = df.select(*keys, *bound_column_names(*columns)).distinct()
    return bounds_df.selectExpr(
        *keys, f"inline(array({structs_sql}))", f"{to[0]}D AS lo", f"{to[1]}D AS hi"
    )


def minmax_fit(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], to: tuple = UNIT_RANGE
) -> DataFrame:
    """Fit scalers on all rows of ``df`` and return them as a scaler table."""
    return extract_scaler_table(
        df.groupBy(*keys).agg(*bound_aggregates(*columns)), keys, columns, to
    )


def minmax_apply(
    df: DataFrame, scalers: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Scale ``column`` of new rows using a scaler table. Series without a scaler are dropped."""
    column_scalers = scalers.where(col("column_name") == column).selectExpr(
        *keys, "data_min AS _min", "data_max AS _max", "lo AS _lo", "hi AS _hi"
    )
    scaled_value = minmax_scale(
        col(column), col("_min"), col("_max"), (col("_lo"), col("_hi"))
    )
    return (
        join_group_stats(df, column_scalers, keys)
        .withColumn(column, scaled_value)
        .select(*df.columns)
    )


def join_scaler_bounds(
    df: DataFrame, scalers: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Join the bounds from a scaler table to ``df``. Series with no scalers are dropped."""
    bound_exprs = [
        expr(
            f"max(data_{agg_name}) FILTER (WHERE column_name = '{column}') AS `{column}_{agg_name}`"
        )
        for column in columns
        for agg_name in ("min", "max")
    ]
    return join_group_stats(
        df.drop(*bound_column_names(*columns)),
        scalers.groupBy(*keys).agg(*bound_exprs),
        keys,
    )
