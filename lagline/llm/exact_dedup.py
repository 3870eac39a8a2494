"""Exact duplicate detection by deterministic block naming (Karp, Miller and Rosenberg, 1972), in pure Spark SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from lagline.llm.frames import (
    left_join_lookup,
    sample_frequent_keys,
    text_or_empty,
    with_group_aggregates,
)
from lagline.session import materialize, repartition_for_compute


def exact_duplicates(
    docs: DataFrame,
    block_bytes: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose texts are byte-for-byte identical.

    Adds ``keep_id`` (the group's largest id), ``group_size`` (its row count) and ``kept`` (whether the row's id
    is ``keep_id``). Each text is split into blocks of ``block_bytes``, and a sort assigns equal blocks the same
    integer value id. Adjacent value ids are then paired and assigned new ones, until one remains per text. Value
    ids come from comparing values rather than hashing them, so different texts cannot collide.

    A null text is treated as empty, and long texts are compared in full. Rows that share an id are each evaluated
    on their own text. Duplicate rows are all counted and get the same result. ``keep_id`` is null only if every
    id in the group is null.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    text = text_or_empty(text_column)
    # The checksum is only used to distinguish rows that share an id.
    row_key = struct(col(id_column).alias("id"), xxhash64(text).alias("checksum"))
    texts = docs.select(row_key.alias("key"), text.cast("binary").alias("bytes"))
    texts = texts.withColumn(
        "width", expr(f"int((greatest(length(bytes), 1) - 1) DIV {block_bytes} + 1)")
    )
    blocks = expr(
        f"transform(sequence(0, width - 1), n -> substring(bytes, n * {block_bytes} + 1, {block_bytes}))"
    )
    blocks_df = texts.select(
        "key",
        lit(1).alias("copies"),
        "width",
        posexplode(blocks).alias("place", "value"),
    )

    levels = [_assign_value_ids(blocks_df)]
    max_blocks = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            _assign_value_ids(_pair_adjacent_ids(levels[-1].where("width > 1")))
        )

    # Identical texts have the same number of blocks, so they reduce to a single value id at the same level.
    text_ids_by_level = [
        level_df.where("width = 1").select(
            "key", "copies", struct(lit(level), "name").alias("identity")
        )
        for level, level_df in enumerate(levels)
    ]
    text_ids = (
        reduce(DataFrame.union, text_ids_by_level)
        .groupBy("key", "identity")
        .agg(F.sum("copies").alias("copies"))
    )
    groups = with_group_aggregates(
        materialize(text_ids),
        "identity",
        "key",
        keep_id=F.max("key.id"),
        group_size=F.sum("copies"),
    )
    joined = left_join_lookup(
        docs, row_key, groups.select("key", "keep_id", "group_size")
    )
    return joined.withColumn("kept", col(id_column).eqNullSafe(col("keep_id")))


def _pair_adjacent_ids(level_df: DataFrame) -> DataFrame:
    """Combine each pair of adjacent value ids in a text into one value. An odd trailing id is paired with null."""
    is_left = col("place") % 2 == 0
    pairs = level_df.groupBy(
        "key",
        expr("(width + 1) DIV 2").alias("width"),
        expr("place DIV 2").alias("place"),
    )
    left, right = (F.max(when(side, col("name"))) for side in (is_left, ~is_left))
    copies = F.sum(when(is_left, col("copies")))
    return materialize(
        pairs.agg(
            copies.alias("copies"),
            struct(left.alias("a"), right.alias("b")).alias("value"),
        )
    )


def _assign_value_ids(blocks_df: DataFrame) -> DataFrame:
    """Replace ``value`` with ``name``, an integer id that two rows share if and only if their values are equal.

    Rows are partitioned and sorted by value, and the id is the position of the value's first occurrence. On its
    own, that would send all rows of a hot value to one task. To avoid this skew, a bounded number of the most
    frequent values in a sample are assigned ids first and broadcast, and their rows are salted to spread them
    evenly. Sampling does not affect which rows are duplicates.
    """
    row_hash = xxhash64("key", "place")
    hot_values = sample_frequent_keys(blocks_df, "value", row_hash)
    hot_values = materialize(
        hot_values.select("value", (-1 - monotonically_increasing_id()).alias("name"))
    )

    is_rare = col("name").isNull()
    blocks_df = blocks_df.join(broadcast(hot_values), "value", "left")
    blocks_df = blocks_df.withColumns(
        {"value": when(is_rare, col("value")), "lot": when(~is_rare, row_hash)}
    )
    sorted_df = repartition_for_compute(blocks_df, "value", "lot").sortWithinPartitions(
        "value", "lot"
    )
    sorted_df = sorted_df.withColumn("position", monotonically_increasing_id())
    value_id = coalesce(
        "name", F.min("position").over(Window.partitionBy("value", "lot"))
    )
    return materialize(
        sorted_df.select("key", "copies", "width", "place", value_id.alias("name"))
    )
