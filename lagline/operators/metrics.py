"""Evaluation metrics for forecasts, classifications and training runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, sqrt, try_divide, when

from lagline.operators.ordering import with_rank

# Probabilities are clipped to this minimum before taking the logarithm.
MIN_PROBABILITY = 1e-7
RANK_DECIMALS = 9


def mse(error: Column) -> Column:
    """Return the mean squared error, ignoring nulls."""
    return avg(error * error)


def rmse(error: Column) -> Column:
    """Return the root mean squared error, ignoring nulls."""
    return sqrt(mse(error))


def regression_metrics(
    df: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Compute per-group ``n_pairs``, ``mse``, ``rmse`` and ``mae`` of ``predicted`` vs. ``actual``, plus any extras."""
    error = col("predicted") - col("actual")
    return df.groupBy(*keys).agg(
        *extra_aggregates,
        count(error).alias("n_pairs"),
        mse(error).alias("mse"),
        rmse(error).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
    )


def classification_scores() -> list[Column]:
    """Return accuracy and log loss aggregates over ``class_label``, ``predicted_class`` and ``probabilities``."""
    n_correct_sql = "count_if(predicted_class = class_label)"
    return [
        expr("count(*) AS n"),
        expr(f"{n_correct_sql} AS n_correct"),
        expr(f"try_divide({n_correct_sql}, count(*)) AS accuracy"),
        expr(
            f"avg(-ln(greatest(probabilities[class_label], {MIN_PROBABILITY}D))) AS log_loss"
        ),
    ]


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def rank_by_rmse(scores_df: DataFrame, keys: Sequence[str], rank_col: str) -> DataFrame:
    """Rank each group's rows by ``rmse``. Values that differ only by rounding error share a rank."""
    return with_rank(scores_df, keys, F.round("rmse", RANK_DECIMALS), rank_col)
