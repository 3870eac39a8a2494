"""Deduplication and missing-value handling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, when

from lagline.functions.numbers import nan_to_null
from lagline.functions.text import first_match
from lagline.operators.ordering import (
    CUMULATIVE_ROWS,
    SeriesSpec,
    WindowAggregate,
    with_window_aggregates,
)
from lagline.operators.resample import explode_spans


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count them in ``n_copies``. Nulls compare equal; duplicates are combined before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias("n_copies"))


def repeated_rows(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str]
) -> DataFrame:
    """Return the rows that duplicate an earlier row of their series on ``columns``, regardless of time.

    ``copy_no`` numbers each duplicate group's rows in time order, and ``first_<time>`` is its earliest time.
    """
    (time_col,) = series.order
    group_spec = replace(series, keys=(*series.keys, *columns), null_keys=True)
    aggregates = {
        "last": WindowAggregate("sum", col("n_copies"), CUMULATIVE_ROWS),
        f"first_{time_col}": WindowAggregate("min", col(time_col), CUMULATIVE_ROWS),
    }
    numbered_df = with_window_aggregates(
        deduplicate_with_counts(df.select(*group_spec.keys, time_col)),
        group_spec,
        **aggregates,
    )
    spans_df = numbered_df.withColumn(
        "first", expr("greatest(last - n_copies + 1, 2)")
    ).drop("n_copies")
    return explode_spans(spans_df, "copy_no")


def impute_from_pattern(
    df: DataFrame, target_col: str, source_col: str, pattern: str, origin: str
) -> DataFrame:
    """Fill nulls in ``target_col`` with the first match of ``pattern`` in ``source_col``.

    The column named by ``origin`` records whether the value was ``given``, was ``recovered`` or is still ``missing``.
    """
    original = col(target_col)
    extracted = first_match(source_col, pattern)
    provenance = (
        when(original.isNotNull(), "given")
        .when(extracted.isNotNull(), "recovered")
        .otherwise("missing")
    )
    return df.withColumns(
        {target_col: coalesce(original, extracted), origin: provenance}
    )
