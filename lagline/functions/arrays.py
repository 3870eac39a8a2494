"""Array expressions for time-series windows, images and class scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    exp,
    flatten,
    lit,
    transform,
)


def flatten_and_rescale(
    matrix: Column | str, divisor: float, data_type: str = "float"
) -> Column:
    """Flatten a 2D array in row-major order and divide each value by ``divisor``."""
    return transform(flatten(matrix), lambda value: (value / divisor).cast(data_type))


def split_into_subsequences(
    window: Column | str, length: int, n_subsequences: int
) -> Column:
    """Split a window of ``length`` steps into consecutive subsequences of equal length."""
    if length % n_subsequences:
        raise ValueError(
            f"a window of {length} steps does not divide into {n_subsequences} equal pieces"
        )
    width = length // n_subsequences
    return array(
        *(F.slice(window, start + 1, width) for start in range(0, length, width))
    )


def softmax(scores: Column) -> Column:
    """Convert scores to probabilities, subtracting the maximum score first to avoid overflow."""

    def normalize(max_score: Column) -> Column:
        return aggregate(
            scores,
            lit(0.0),
            lambda total, score: total + exp(score - max_score),
            lambda total: transform(
                scores, lambda score: exp(score - max_score) / total
            ),
        )

    # Passing the maximum through a one-element array computes it once rather than once per score.
    return transform(array(array_max(scores)), normalize)[0]


def argmax(values: Column) -> Column:
    """Return the zero-based index of the largest element. Ties resolve to the lowest index."""
    return (array_position(values, array_max(values)) - 1).cast("int")
