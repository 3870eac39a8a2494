"""Batch and streaming I/O for the Parquet tables in a data directory."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lagline.operators.cleaning import without_nan
from lagline.schemas import ROW_KEYS, TABLE_SCHEMAS
from lagline.session import run_concurrently

# Approximate micro-batch size when a stream processes a backlog of files.
BYTES_PER_BATCH = 64 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_distinct(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table, convert NaN to null and deduplicate. If ``columns`` are given, read only those and the row key."""
    df = read_table(spark, data_dir, name)
    if columns:
        df = df.select(*dict.fromkeys((*ROW_KEYS[name], *columns)))
    return without_nan(df).distinct()


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    # The file source rejects a plain path to a single file, but accepts a glob pattern that matches it.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write or overwrite the table ``<folder>/<name>``, and return a DataFrame that reads it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> None:
    """Write or overwrite several independent tables concurrently."""
    run_concurrently(
        spark, *(partial(write_table, df, folder, name) for name, df in tables.items())
    )
