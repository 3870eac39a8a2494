"""Numeric expressions for missing values, rounding and scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, lit, log2, nanvl, rint, try_divide, when

UNIT_RANGE = (0.0, 1.0)
SIGNED_RANGE = (-1.0, 1.0)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark aggregates propagate NaN but skip nulls."""
    return nanvl(value, lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(value) < float("inf"), value)


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round half to even on the binary floating-point value, matching NumPy."""
    return rint(value * 10**digits) / 10**digits


def rounded_percentage(count: Column, total: Column, digits: int = 2) -> Column:
    """Return ``count`` as a percentage of ``total``, or null if ``total`` is zero.

    The exact quotient is rounded half to even.
    """
    quotient = try_divide(count.cast("decimal(18,0)"), total.cast("decimal(18,0)"))
    return bround(quotient.cast("decimal(24,19)") * 100, digits).cast("double")


def log2_transform(value: Column, offset: float = 0.0) -> Column:
    """Return the base-2 logarithm of ``value + offset``, or null if the sum is not positive."""
    return log2(value + offset)


def _safe_range(data_min: Column, data_max: Column) -> Column:
    return when(data_max == data_min, 1.0).otherwise(data_max - data_min)


def minmax_scale(
    value: Column, data_min: Column, data_max: Column, bounds: tuple = UNIT_RANGE
) -> Column:
    """Scale ``data_min..data_max`` to ``bounds``. A zero data range is treated as 1, and values are not clipped."""
    return (value - data_min) * (bounds[1] - bounds[0]) / _safe_range(
        data_min, data_max
    ) + bounds[0]


def minmax_unscale(
    scaled: Column, data_min: Column, data_max: Column, bounds: tuple = UNIT_RANGE
) -> Column:
    """Invert :func:`minmax_scale`."""
    return (scaled - bounds[0]) / (bounds[1] - bounds[0]) * _safe_range(
        data_min, data_max
    ) + data_min
