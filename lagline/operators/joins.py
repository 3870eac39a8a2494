"""Null-safe, skew-aware joins between rows and per-group statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct
from pyspark.sql.types import AtomicType

from lagline.session import materialize_with_sum

T = TypeVar("T")

BROADCAST_BYTES = 32 << 20
HEAVY_GROUPS = 10_000


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_keys: bool = True,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other.

    Pass ``null_keys=False`` for non-nullable keys: plain equality lets Spark reuse an existing partitioning.
    """
    if not null_keys:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its size in bytes, measured from its rows rather than its plan."""
    size_exprs = ["8L"]
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"8L * coalesce(octet_length(to_json(`{field.name}`)), 1)"
            )
        elif field.dataType.typeName() in ("string", "binary"):
            size_exprs.append(f"16 + coalesce(octet_length(`{field.name}`), 0)")
        else:
            size_exprs.append("8")
    return materialize_with_sum(df, expr(" + ".join(size_exprs)))


def batch_by_broadcast_limit(
    items: Iterable[T], size_of: Callable[[T], int]
) -> list[list[T]]:
    """Group consecutive items into batches that each fit within the broadcast size limit."""
    batches, remaining_bytes = [], 0
    for item in items:
        size = size_of(item)
        if size > BROADCAST_BYTES:
            raise ValueError(
                f"{size} bytes cannot be broadcast; the limit is {BROADCAST_BYTES}"
            )
        if size > remaining_bytes or not batches:
            batches.append([])
            remaining_bytes = BROADCAST_BYTES
        batches[-1].append(item)
        remaining_bytes -= size
    return batches


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's single row in ``stats_df``. Unmatched groups are dropped.

    Global statistics use a scalar subquery. Per-group statistics are broadcast if their measured size allows.
    Otherwise, only those for hot keys (with more than ``1 / HEAVY_GROUPS`` of the rows) are broadcast.
    There are fewer than ``HEAVY_GROUPS`` hot keys, and the remaining keys can be shuffled without heavy skew.
    """
    if not keys:
        stats_struct = stats_df.select(struct(*stats_df.columns)).scalar()
        return df.withColumn("_stats", stats_struct).select(*df.columns, "_stats.*")
    stats_df, size_bytes = materialize_with_size(stats_df)
    if size_bytes <= BROADCAST_BYTES:
        return null_safe_join(df, broadcast(stats_df), keys)

    counts_df = df.groupBy(*keys).count()
    hot_keys_df = counts_df.where(
        col("count") * HEAVY_GROUPS > counts_df.select(F.sum("count")).scalar()
    ).select(*keys)
    hot_stats_df, size_bytes = materialize_with_size(
        null_safe_join(stats_df, hot_keys_df, keys, "semi")
    )
    if size_bytes <= BROADCAST_BYTES:
        hot_stats_df = broadcast(hot_stats_df)
    remaining_df = null_safe_join(df, hot_stats_df, keys, "anti")
    return null_safe_join(df, hot_stats_df, keys).unionByName(
        null_safe_join(remaining_df, stats_df, keys)
    )
