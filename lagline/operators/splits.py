"""Chronological and random splits into training, validation and test sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from lagline.operators.ordering import SeriesSpec, in_slice, with_positions
from lagline.session import get_task_count

TRAIN, VALIDATION, TEST = ROLES = ("train", "validation", "test")
N_FOLDS = 3

_RADIX_BITS = 12


def holdout_split(n_test: int) -> Column:
    """Label the last ``n_test`` rows of a series ``test`` and the rest ``train``. Requires position columns."""
    return (
        when(in_slice(start=-n_test), TEST).otherwise(TRAIN) if n_test else lit(TRAIN)
    )


def validation_split(
    index: Column, n: Column, percent: int = 10, gap: int = 1
) -> Column:
    """Label the first ``100 - percent`` percent of ``n`` rows ``train`` and the rest ``validation``.

    The first ``gap`` rows after the training set are left null.
    """
    n_train = call_function("div", n * (100 - percent), lit(100))
    return when(index < n_train, TRAIN).when(
        (index >= n_train + gap) & (index < n), VALIDATION
    )


def is_in_fold(
    index: Column, n: Column, fold: Column | int, n_folds: int = N_FOLDS
) -> Column:
    """Check whether a row precedes the end of a fold. False if the series is too short for one test row per fold."""
    test_size = call_function("div", n, lit(n_folds + 1))
    return (test_size > 0) & (index < n - (n_folds - 1 - fold) * test_size)


def fold_split(
    index: Column, n: Column, fold: Column | int, n_folds: int = N_FOLDS
) -> Column:
    """Return a row's split label in an expanding-window fold, or null if the fold does not use the row.

    Each successive fold tests on a later block of ``n div (n_folds + 1)`` rows, and splits all rows before
    that block with :func:`validation_split`.
    """
    test_start = n - (n_folds - fold) * call_function("div", n, lit(n_folds + 1))
    split_label = when(
        index < test_start, validation_split(index, test_start)
    ).otherwise(TEST)
    return when(is_in_fold(index, n, fold, n_folds), split_label)


def explode_folds(positioned_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Repeat each row for every ``fold`` that uses it, with its label in ``split``."""
    return (
        positioned_df.withColumn("fold", explode(lit(list(range(n_folds)))))
        .withColumn(
            "split", fold_split(col("pos"), col("length"), col("fold"), n_folds)
        )
        .where("split IS NOT NULL")
    )


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test sets, recording each row's source in ``split``."""
    return train_df.withColumn("split", lit(TRAIN)).unionByName(
        test_df.withColumn("split", lit(TEST))
    )


def random_sort_key(id_column: str, *seeds: int | Column) -> Column:
    """Return a deterministic pseudorandom sort key. The hash is one-to-one on integer ids, so there are no ties."""
    return xxhash64(*map(lit, seeds), col(id_column).cast("long"))


def bottom_k_condition(df: DataFrame, key: Column, k: int) -> Column:
    """Return a predicate matching exactly the ``k`` rows with the lowest unique integer ``key``.

    Uses radix selection to avoid sorting or shuffling the rows. Each pass counts the keys in at most 4,096
    equal-width buckets and narrows to the one containing the k-th key. Random keys take two or three
    passes, and the worst case is six.
    """
    keys_df = df.select(key.cast("long").alias("key"))
    low, high, n = keys_df.selectExpr("min(key)", "max(key)", "count(*)").first()
    if not 0 < k < n:
        return lit(k > 0)
    while low < high:
        shift = max((high - low).bit_length() - _RADIX_BITS, 0)
        histogram = (
            keys_df.where(col("key").between(low, high))
            .groupBy(shiftright("key", shift))
            .count()
        )
        for bucket, bucket_size in sorted(histogram.collect()):
            low = bucket << shift
            high = ((bucket + 1) << shift) - 1
            if bucket_size >= k:
                break
            k -= bucket_size
        if bucket_size == k:
            break
    return key <= high


def with_shuffled_positions(
    df: DataFrame, id_column: str, seed: int, epochs: int
) -> DataFrame:
    """Repeat each row for every ``epoch_no`` (1-based), with its ``pos`` in that epoch's random order."""
    # The leading bits of a uniform key give evenly sized chunks, about eight per task, without sampling.
    chunk_bits = get_task_count(df.sparkSession).bit_length() + 2
    series = SeriesSpec(
        ("epoch_no",),
        ("_key",),
        chunk=f"shiftright(_key, {64 - chunk_bits})",
        null_keys=False,
    )
    epoch_df = df.withColumn("epoch_no", explode(sequence(lit(1), lit(epochs), lit(1))))
    epoch_df = epoch_df.withColumn(
        "_key", random_sort_key(id_column, seed, col("epoch_no"))
    )
    return with_positions(epoch_df, series).drop("_key", "length")


def batch_number(index: Column, batch_size: int) -> Column:
    """Return the mini-batch number of the sample at ``index``. Only the last batch can be incomplete."""
    return call_function("div", index, lit(batch_size))
