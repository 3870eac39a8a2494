"""A versioned Parquet table with exactly-once appends for batch loads and streams."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lagline.operators.joins import null_safe_join
from lagline.sources.files import list_dir, publish_text, read_text

# Number of segments in a tier that are compacted into a single segment in the next tier.
COMPACTION_FAN_IN = 8


class VersionedTable:
    """A merge-on-read table of Parquet segment directories, with a manifest of active segments per version.

    Each batch writes only its own rows and then commits a new manifest, so a job that fails midway leaves the
    table unchanged, and a replayed version is skipped. Rows with the same key are merged on read or during
    compaction, and each row is rewritten a logarithmic number of times. Versions must increase, and concurrent
    writers are not supported. Nothing is deleted; segments not in the latest manifest are left to a retention policy.

    An existing table uses its stored definition, so readers need only the path.

    Args:
        schema: The table schema.
        keys: The primary key columns, which must be unique within a batch. Without keys, the table is append-only.
        merge: SQL aggregates used to merge values, by column. Other columns take the latest ``_version``'s value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        keys: Sequence[str] = (),
        merge: Mapping[str, str] | None = None,
    ):
        self.spark, self.path = spark, path
        self.version = max(map(int, list_dir(spark, f"{path}/versions")), default=None)
        if self.version is not None:
            self._listing = json.loads(
                read_text(spark, f"{path}/versions/{self.version}")
            )
        elif schema is not None:
            self._listing = {
                "schema": schema.jsonValue(),
                "keys": list(keys),
                "merge": dict(merge or {}),
                "tiers": [],
            }
        else:
            raise FileNotFoundError(f"there is no table at {path}")
        self.schema = StructType.fromJson(self._listing["schema"])

    @property
    def next_version(self) -> int:
        return 0 if self.version is None else self.version + 1

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a semi join on the key columns in ``keys_df``."""
        return self._merged(
            [segment for tier in self._listing["tiers"] for segment in tier], keys_df
        ).drop("_version")

    def append(self, df: DataFrame, version: int) -> None:
        """Append a batch, unless this version or a later one has already been committed."""
        if version < self.next_version:
            return
        tiers = [*map(list, self._listing["tiers"]), []]
        tiers[0].append(
            self._write(
                df.select(
                    *self.schema.names, lit(version).cast("bigint").alias("_version")
                )
            )
        )
        for tier, next_tier in zip(tiers, tiers[1:]):
            if len(tier) == COMPACTION_FAN_IN:
                next_tier.append(self._write(self._merged(tier)))
                tier.clear()
        manifest = self._listing | {"tiers": tiers if tiers[-1] else tiers[:-1]}
        publish_text(
            self.spark, f"{self.path}/versions", str(version), json.dumps(manifest)
        )
        self.version, self._listing = version, manifest

    def _write(self, df: DataFrame) -> str:
        segment = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{segment}")
        return segment

    def _merged(
        self, segments: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("_version", "long")
        )
        df, keys = (
            reader.parquet(*(f"{self.path}/{segment}" for segment in segments)),
            self._listing["keys"],
        )
        if keys_df is not None:
            df = null_safe_join(df, keys_df.distinct(), keys_df.columns, "semi")
        if not keys or len(segments) < 2:
            return df
        agg_exprs = {
            name: f"max_by(`{name}`, _version)" for name in df.drop(*keys).columns
        } | self._listing["merge"]
        merged_df = df.groupBy(*keys).agg(
            *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
        )
        return merged_df.select(*df.columns)
