"""Helpers for running a streaming query until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lagline.session import get_task_count
from lagline.sources.versioned import VersionedTable

# State grows without bound when there is no watermark, so keep it off-heap and checkpoint only the changelog.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_append_writer(
    table: VersionedTable,
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Create a writer that applies ``transform`` to each micro-batch's updated rows and appends them to ``table``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version:
            # A replayed micro-batch is already committed to the table, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        table.append(transform(batch_df), batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(write_batch)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, base_dir: str
) -> None:
    """Process all available input, resuming from the checkpoint in ``<base_dir>/progress``.

    A query copies the session config when it starts, so the streaming defaults are set only during startup.
    """
    defaults = _STATE_STORE_CONFIG | {
        "spark.sql.shuffle.partitions": str(get_task_count(spark))
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        query = (
            writer.option("checkpointLocation", f"{base_dir}/progress")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
