"""Stationarity checks: split-half mean and variance, and the augmented Dickey-Fuller (ADF) test."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.polynomial.polynomial import polyval
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    expr,
    posexplode,
    var_pop,
    when,
)

from lagline.functions.numbers import finite_or_null
from lagline.operators.joins import join_group_stats, null_safe_join
from lagline.operators.windows import segments

SIGNIFICANCE_LEVEL = 0.05
MIN_ADF_LENGTH = 20

# Critical values of the test with a constant, as polynomials in 1/N (MacKinnon 2010).
CRITICAL_VALUES = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.040),
    "crit_10": (-2.56677, -1.5384, -2.809, 0.0),
}
# The p-value is the normal CDF of a polynomial in the test statistic (MacKinnon 1994).
SMALL_P_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
LARGE_P_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)
LOWEST_STATISTIC = -18.83
POLYNOMIAL_SWITCH = -1.61
HIGHEST_STATISTIC = 2.74

# A column is treated as collinear when the others leave less than this fraction of its sum of squares unexplained.
_RANK_TOLERANCE = 1e-11
_SEGMENT_ROWS = 8192
_ADF_RESULT_TYPE = pa.struct(
    [("used_lag", pa.int32()), ("adf_stat", pa.float64()), ("p_value", pa.float64())]
)


def half_moments(
    positioned_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute the mean and population variance of each half of a series, split at n/2 rounded half to even."""
    moments = []
    for half, condition in (("1", "pos < cut"), ("2", "pos >= cut")):
        value = when(expr(condition), col(column))
        moments += [
            avg(value).alias(f"mean_{half}"),
            var_pop(value).alias(f"variance_{half}"),
        ]
    midpoint_df = positioned_df.selectExpr(
        "*", "length AS n", "bigint(rint(length / 2)) AS cut"
    )
    return midpoint_df.groupBy(*keys, "n", "cut").agg(*moments)


def adf_test(
    positioned_df: DataFrame,
    keys: Sequence[str],
    column: str,
    max_lag: int | None = None,
    autolag: bool = True,
) -> DataFrame:
    """Run the ADF test per series, at the lag that minimizes AIC, or at ``max_lag`` if ``autolag`` is off.

    ``positioned_df`` must have ``pos`` and ``length``; rows with ``pos >= length`` are ignored. Results other
    than ``n`` are null if a series is too short or has a missing value, or if its regression is singular
    or a perfect fit.

    The design matrix is never materialized. Each segment produces a few partial sums per lag, Spark aggregates
    them, and one small system is solved per series, so the cost per value is linear in the lag, not quadratic.
    """
    in_range = expr("pos < length")
    value = when(in_range, finite_or_null(col(column)))
    n = count_if(in_range)
    series_stats = positioned_df.groupBy(*keys).agg(
        n.alias("n"), when(count(value) == n, avg(value)).alias("_mean")
    )
    eligible_df = positioned_df.where(
        f"pos < length AND length >= {MIN_ADF_LENGTH}"
    ).withColumn("_lags", _lags(max_lag))
    segments_df = segments(
        eligible_df,
        keys,
        value,
        col("_lags") + 1,
        labels=[column],
        constants=["_lags", "length"],
        size=_SEGMENT_ROWS,
    )
    partial_sums = arrow_udf(_compute_segment_sums, "array<double>")(
        expr(f"array_append(x, element_at(samples, -1).`{column}`)").cast(
            "array<double>"
        ),
        "_mean",
        "_lags",
        expr("segment_no = 0"),
        expr("element_at(samples, -1).pos = length - 1"),
    )
    series_sums = (
        join_group_stats(segments_df, series_stats.drop("n"), keys)
        .where("_mean IS NOT NULL")
        .select(*keys, "_lags", posexplode(partial_sums).alias("_slot", "_sum"))
        .groupBy(*keys, "_lags", "_slot")
        .agg(F.sum("_sum").alias("_sum"))
        .groupBy(*keys, "_lags")
        .agg(expr("sort_array(collect_list(struct(_slot, _sum)))._sum AS _sums"))
    )
    fits = series_sums.select(
        *keys, _make_solver_udf(autolag)("_sums", "_lags").alias("_fit")
    )
    results_df = (
        null_safe_join(series_stats, fits, keys, "left")
        if keys
        else join_group_stats(series_stats, fits, [])
    )
    return results_df.selectExpr(
        *keys, "n", "_fit.*", "n - 1 - _fit.used_lag AS n_obs"
    ).selectExpr(
        *keys,
        "n",
        "used_lag",
        "n_obs",
        "adf_stat",
        "p_value",
        *(
            " + ".join(
                f"{coef}D / pow(n_obs, {power})" for power, coef in enumerate(coefs)
            )
            + f" AS {name}"
            for name, coefs in CRITICAL_VALUES.items()
        ),
        f"p_value <= {SIGNIFICANCE_LEVEL}D AS stationary",
    )


def _lags(max_lag: int | None) -> Column:
    """Return the largest lag to try: ``max_lag`` or Schwert's rule, capped to leave enough rows for the fit."""
    requested_lag = (
        "ceil(12 * sqrt(sqrt(length / 100)))" if max_lag is None else max_lag
    )
    return expr(f"int(least({requested_lag}, length div 2 - 2))")


def _compute_segment_sums(
    values: pa.Array, mean: pa.Array, lags: pa.Array, first: pa.Array, last: pa.Array
) -> pa.Array:
    """Compute each segment's partial sums: five rows of ``lags + 3`` values that are additive over a series.

    Three rows are the dot products of the constant, the level and the current difference with every regression
    column. The other two hold the series' first and last values, and are zero for interior segments.
    """
    results = []
    segment_params = (column.to_pylist() for column in (mean, lags, first, last))
    for segment, series_mean, lag, is_first, is_last in zip(values, *segment_params):
        y = segment.values.to_numpy() - series_mean
        diffs, level = np.diff(y), y[lag:-1]
        sums = np.zeros((5, lag + 3))
        for row, vector in zip(sums, (np.ones_like(level), level, diffs[lag:])):
            row[:] = vector.sum(), vector @ level, *np.correlate(diffs, vector)[::-1]
        sums[3, : lag + 1] = y[: lag + 1] * is_first
        sums[4, : lag + 1] = y[-lag - 1 :] * is_last
        results.append(sums.ravel())
    return pa.array(results, pa.list_(pa.float64()))


def _make_solver_udf(autolag: bool) -> Callable[..., Column]:
    def solve(sums: pa.Array, lags: pa.Array) -> pa.Array:
        series = zip(sums, lags.to_pylist())
        return pa.array(
            [
                _fit(row.values.to_numpy().reshape(5, -1), lag, autolag)
                for row, lag in series
            ],
            _ADF_RESULT_TYPE,
        )

    return arrow_udf(solve, "struct<used_lag: int, adf_stat: double, p_value: double>")


def _fit(sums: np.ndarray, lags: int, autolag: bool) -> tuple[int, float, float] | None:
    """Select the lag, refit on all rows usable at that lag, and return the lag, test statistic and p-value."""
    head, tail = sums[3:, : lags + 1]
    head_diffs = np.diff(head)[::-1]
    tail_diffs = np.diff(tail)[::-1]
    # Gram matrix columns: constant, level, differences at lags 0 to ``lags``. Lagging two differences once more
    # shifts their rows by one, which adds a product at the start of the series and drops one at the end.
    gram = np.empty((lags + 3, lags + 3))
    gram[:3], gram[:, :3] = sums[:3], sums[:3].T
    for lag in range(lags):
        gram[lag + 3, 3:] = (
            gram[lag + 2, 2:-1]
            + head_diffs[lag] * head_diffs
            - tail_diffs[lag] * tail_diffs
        )

    column_order = [0, 1, *range(3, lags + 3), 2]
    try:
        cholesky_factor = np.linalg.cholesky(gram[np.ix_(column_order, column_order)])
    except np.linalg.LinAlgError:
        return None
    sums_of_squares = gram.diagonal().copy()
    sums_of_squares[2:] = sums_of_squares[2:].max()
    if np.any(cholesky_factor.diagonal() ** 2 <= _RANK_TOLERANCE * sums_of_squares):
        return None

    # The Cholesky factor's last row holds each additional lag's contribution to the fit, so it gives
    # the residual sum of squares of every candidate lag.
    rss = np.cumsum(cholesky_factor[-1, :1:-1] ** 2)[::-1]
    aic = gram[0, 0] * np.log(rss / rss[0]) + 2 * np.arange(lags + 1)
    used_lag = int(np.argmin(aic)) if autolag else lags

    gram = gram[: used_lag + 3, : used_lag + 3]
    for offset in range(lags - used_lag):
        row = np.r_[
            1.0, head[lags - offset - 1], head_diffs[offset : offset + used_lag + 1]
        ]
        gram += np.outer(row, row)
    # With the level as the last regressor, its t-statistic can be read from the Cholesky factor's last row.
    column_order = [0, *range(3, used_lag + 3), 1, 2]
    level_projection, residual_norm = np.linalg.cholesky(
        gram[np.ix_(column_order, column_order)]
    )[-1, -2:]
    statistic = float(
        level_projection / residual_norm * math.sqrt(gram[0, 0] - used_lag - 2)
    )
    return used_lag, statistic, _compute_p_value(statistic)


def _compute_p_value(statistic: float) -> float:
    if not LOWEST_STATISTIC <= statistic <= HIGHEST_STATISTIC:
        return float(statistic > 0)
    polynomial = (
        SMALL_P_POLYNOMIAL if statistic <= POLYNOMIAL_SWITCH else LARGE_P_POLYNOMIAL
    )
    return math.erfc(-polyval(statistic, polynomial) / math.sqrt(2)) / 2
