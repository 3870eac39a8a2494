"""Model persistence in Parquet, partitioned by family and run settings."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, max_by

from lagline.functions.text import run_name
from lagline.operators.ordering import top_k_per_group
from lagline.schemas import RUN_SETTING_COLUMNS, TABLE_SCHEMAS
from lagline.session import materialize
from lagline.sources.files import list_dir
from lagline.sources.tables import write_table

_MODEL_COLUMNS = ("model_id", "family", *RUN_SETTING_COLUMNS, "layers")
_STORED_MODEL_SCHEMA = f"{TABLE_SCHEMAS['saved_models']}, settings string"


class ModelStore:
    """Stores artifacts by run name in the ``models``, ``scalers`` and ``history`` directories under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def save(self, models_df: DataFrame) -> None:
        """Upsert rows with the ``saved_models`` schema, keyed by run name.

        The highest ``model_id`` is kept for each run name, regardless of save order. Only the
        affected partitions are overwritten.
        """
        named_df = models_df.select(*_MODEL_COLUMNS, run_name().alias("run_name"))
        latest_df = top_k_per_group(named_df, ["run_name"], [desc("model_id")])
        existing_df = self.load().select("run_name", col("model_id").alias("held_id"))
        upserts_df = latest_df.join(existing_df, "run_name", "left").where(
            "held_id IS NULL OR model_id >= held_id"
        )
        output_df = upserts_df.selectExpr(
            *_MODEL_COLUMNS, "substr(run_name, length(family) + 2) AS settings"
        )
        writer = materialize(output_df).write.partitionBy("family", "settings")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            f"{self.path}/models"
        )

    def load(self, name: str | None = None) -> DataFrame:
        """Load all stored models with their ``run_name``, or only the one matching ``name``."""
        paths = (
            [f"{self.path}/models"]
            if list_dir(self.spark, f"{self.path}/models")
            else []
        )
        models_df = self.spark.read.schema(_STORED_MODEL_SCHEMA).parquet(*paths)
        models_df = models_df.select(
            *_MODEL_COLUMNS, concat_ws("/", "family", "settings").alias("run_name")
        )
        return models_df if name is None else models_df.where(col("run_name") == name)

    def newest_run(self, family: str) -> str | None:
        """Return the run name with the highest ``model_id`` in ``family``, or None if the family has no models."""
        return (
            self.load()
            .where(col("family") == family)
            .agg(max_by("run_name", "model_id"))
            .first()[0]
        )

    def save_scalers(self, name: str, scalers_df: DataFrame) -> None:
        """Save a model's scaler table."""
        write_table(scalers_df, f"{self.path}/scalers", quote(name, safe=""))

    def load_scalers(self, name: str) -> DataFrame:
        """Load a model's scaler table."""
        return self.spark.read.parquet(f"{self.path}/scalers/{quote(name, safe='')}")

    def save_history(self, name: str, history_df: DataFrame) -> None:
        """Save a model's per-epoch training history."""
        write_table(history_df, f"{self.path}/history", quote(name, safe=""))

    def load_history(self, name: str) -> DataFrame:
        """Load a model's per-epoch training history."""
        return self.spark.read.parquet(f"{self.path}/history/{quote(name, safe='')}")
