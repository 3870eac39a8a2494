"""Helpers for Spark sessions, shared directories, checkpointing and repartitioning."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

ROWS_PER_TASK = 1_000_000

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("lagline").config(
        map={**DEFAULT_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="lagline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_sum(df: DataFrame, value_col: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the sum of the integer expression ``value_col``."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.agg(F.sum(value_col)).first()[0] or 0


def materialize_partitioned(df: DataFrame, column: str) -> DataFrame:
    """Materialize ``df`` in the shared directory as Parquet partitioned by ``column``, to allow partition pruning."""
    path = resolve_output_dir(df.sparkSession, None, f"by-{column}")
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so that small stages do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a wide stage: the number of shuffle partitions, but at least one per core.

    In local mode, Spark's default of 200 partitions applies only if it is set explicitly.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or (
        1 if _is_local_mode(spark) else 200
    )
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def repartition_for_compute(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Hash-partition ``df`` to full parallelism ahead of compute-intensive work.

    Adaptive query execution sizes partitions by bytes, and would coalesce such rows into too few tasks.
    """
    return df.repartition(get_task_count(df.sparkSession), *columns)


def repartition_by_size(df: DataFrame, n_rows: int, *columns: str) -> DataFrame:
    """Repartition about ``n_rows`` narrow rows like :func:`repartition_for_compute`, with more tasks if too large."""
    return df.repartition(
        max(get_task_count(df.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)),
        *columns,
    )


def repartition_small_scan(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan that has too few splits to keep half the cores busy. Larger scans are returned unchanged."""
    has_few_splits = (
        2 * df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_for_compute(df, *columns) if has_few_splits else df


@contextmanager
def scanning_in(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily set the minimum partition count of file scans to ``tasks``, unless it is already configured."""
    config_key = "spark.sql.files.minPartitionNum"
    if was_unset := spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, tasks)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(config_key)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of driver-side rows, such as a loss history."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
