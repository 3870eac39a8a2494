"""Sliding windows over rows indexed by position.

Sliding windows duplicate each value once per step, so they are never shuffled or stored here. Series
are shuffled as *segments* instead, and windows are sliced from them in the task that needs them. A segment
is a single row holding a bounded, contiguous slice of one series:

``samples``
    An array of structs, one per row to predict, with its ``pos`` and labels.
``x``
    The input steps, oldest first. It ends with the newest step of the last sample's window, so
    consecutive samples have consecutive windows that end at the last ``size(samples)`` steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
)

from lagline.session import repartition_for_compute

SAMPLES_PER_SEGMENT = 512


def segments(
    df: DataFrame,
    keys: Sequence[str],
    features: Column,
    lookback: int | Column,
    *,
    start: int | Column = 0,
    labels: Sequence[str] = (),
    constants: Sequence[str] = (),
    size: int = SAMPLES_PER_SEGMENT,
) -> DataFrame:
    """Pack rows with gap-free positions ``pos`` into segments of at most ``size`` samples.

    Args:
        features: The input for each time step, either a scalar or an array of features.
        lookback: The number of preceding rows a sample needs. Must be constant within a series.
        start: The position of the first sample. Rows with too few preceding rows are never samples.
        labels: The columns to keep for each sample.
        constants: Columns that are constant within a series, to keep for each segment.
    """
    lookback = lit(lookback).cast("int")
    offset = col("pos") - greatest(lit(start), lookback)
    segment_numbers = expr(
        f"sequence(greatest(_offset, 0) div {size}, (_offset + _lookback) div {size})"
    )
    exploded = (
        df.withColumns({"_offset": offset, "_lookback": lookback})
        .where("_offset + _lookback >= 0")
        .select(
            *keys,
            *constants,
            "_lookback",
            struct("pos", features.alias("_step"), *labels).alias("_row"),
            explode(segment_numbers).alias("segment_no"),
        )
    )
    grouped = (
        repartition_for_compute(exploded, *keys, "segment_no")
        .groupBy(*keys, "segment_no")
        .agg(
            sort_array(collect_list("_row")).alias("_rows"),
            *(first(name).alias(name) for name in (*constants, "_lookback")),
        )
    )
    is_gap_free = "element_at(_rows, -1).pos - _rows[0].pos = size(_rows) - 1"
    sample_fields = ", ".join(f"_targets.`{name}`" for name in ("pos", *labels))
    return (
        grouped.where(
            f"if({is_gap_free}, size(_rows) > _lookback, raise_error('positions must be gap-free'))"
        )
        .withColumn("_targets", expr("slice(_rows, _lookback + 1, size(_rows))"))
        .select(
            *keys,
            "segment_no",
            *constants,
            expr("slice(_rows._step, 1, size(_rows) - 1) AS x"),
            expr(f"arrays_zip({sample_fields}) AS samples"),
        )
    )


def build_forecast_segments(
    df: DataFrame,
    keys: Sequence[str],
    features: Column,
    lookback: int,
    *,
    time: str,
    constants: Sequence[str] = (),
) -> DataFrame:
    """Build a single-sample segment for forecasting the next step of each series with at least ``lookback`` rows.

    ``df`` must have ``pos`` and ``length``. The sample's only label is the series' last ``time``.
    """
    latest_rows = df.where(f"length >= {lookback} AND pos >= length - {lookback}")
    return (
        repartition_for_compute(latest_rows, *keys)
        .groupBy(*keys, *constants)
        .agg(
            sort_array(collect_list(struct("pos", features.alias("step"))))[
                "step"
            ].alias("x"),
            array(struct(F.max(time).alias(time))).alias("samples"),
        )
    )


def build_sliding_windows(
    df: DataFrame,
    keys: Sequence[str],
    features: Column,
    lookback: int,
    *,
    start: int | Column = 0,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Return one row per sample with the keys, ``pos``, the labels, and the ``lookback`` preceding steps in ``x``.

    Windows are row-based, so they span gaps in time. See :func:`segments` for the arguments.
    """
    segments_df = segments(df, keys, features, lookback, start=start, labels=labels)
    # Referencing ``x`` in the generator makes Spark evaluate it once per segment rather than once per sample.
    exploded_samples = posexplode(
        expr(f"slice(samples, 1, size(x) - {lookback} + 1)")
    ).alias("_index", "_sample")
    return segments_df.select(*keys, "x", exploded_samples).select(
        *keys, "_sample.*", expr(f"slice(x, _index + 1, {lookback}) AS x")
    )
