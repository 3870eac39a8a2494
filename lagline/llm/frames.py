"""DataFrame helpers shared by the operators: adding output columns and computing skew-safe group aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from lagline.session import get_task_count

_SAMPLING_INTERVAL = 32
_MAX_FREQUENT_KEYS = 4096


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting existing columns with the same names."""
    name = unique_column_name(df, "record")
    return flatten_struct(df.withColumn(name, struct_col), name)


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting existing columns with the same names."""
    fields = df.schema[name].dataType.names
    return df.drop(*fields).select("*", f"{name}.*").drop(name)


def left_join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join ``lookup_df`` on its unique ``key`` column and add its other columns, with nulls for unmatched rows.

    The join key is computed before the join, so text needed only for the key is not shuffled. Use a struct key
    for null-safe matching of its fields.
    """
    left_key, right_key, lookup_struct = (
        unique_column_name(df, base_name) for base_name in ("mine", "theirs", "found")
    )
    packed = lookup_df.select(
        col("key").alias(right_key),
        struct(*lookup_df.drop("key").columns).alias(lookup_struct),
    )
    joined = df.withColumn(left_key, join_key).join(
        packed, col(left_key) == col(right_key), "left"
    )
    return flatten_struct(joined.drop(left_key, right_key), lookup_struct)


def filter_kept_rows(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *input_columns: str
) -> DataFrame:
    """Return the rows that ``operator`` flags as ``kept``, unchanged. Only ``input_columns`` are exposed to it."""
    return (
        operator(docs.select(*input_columns, struct("*").alias("row")))
        .where("kept")
        .select("row.*")
    )


def deduplicate_by_id_and_text(
    df: DataFrame,
    source_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``df`` by id and text. If ``source_df`` has no duplicate ids, ``df`` is not shuffled."""
    if (
        source_df.groupBy(col(id_column).alias("id")).count().where("count > 1").count()
        == 0
    ):
        return df
    digest = unique_column_name(df, "digest")
    return (
        df.withColumn(digest, sha2(text_or_empty(text_column), 256))
        .dropDuplicates([id_column, digest])
        .drop(digest)
    )


def salt(df: DataFrame, *columns: str | Column) -> Column:
    """Return a deterministic salt that spreads a group's rows across all tasks. ``columns`` must vary within the group."""
    return pmod(xxhash64(*columns), lit(get_task_count(df.sparkSession)))


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str | Column, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each ``key`` group to every row. The key must not be null.

    Unlike a window function, this never sends a whole group to one task. Aggregates are partially computed before
    the shuffle, replicated for each salt of ``salt_by`` that occurs in the group, and joined back on key and salt.
    ``df`` is scanned twice.
    """
    salted = df.withColumn("_salt", salt(df, salt_by))
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    groups = salted.groupBy(key).agg(collect_set("_salt").alias("_salt"), *agg_exprs)
    return salted.join(
        groups.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def sample_frequent_keys(
    df: DataFrame, key: str, sample_hash: Column, *aggregates: Column
) -> DataFrame:
    """Return a bounded number of the most frequent keys in a sample, with ``aggregates`` over their sampled rows.

    ``sample_hash`` determines whether a row is sampled. This is only used to keep hot keys out of a shuffle.
    """
    sampled = (
        df.where(pmod(sample_hash, lit(_SAMPLING_INTERVAL)) == 0)
        .groupBy(key)
        .agg(count("*").alias("_n"), *aggregates)
    )
    return (
        sampled.where("_n > 2")
        .orderBy(desc("_n"), key)
        .limit(_MAX_FREQUENT_KEYS)
        .drop("_n")
    )
