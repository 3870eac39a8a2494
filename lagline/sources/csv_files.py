"""Readers and writers for CSV files with headers, used to exchange time series with other tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from lagline.functions.times import TimeGranularity
from lagline.operators.cleaning import without_nan
from lagline.operators.ordering import SeriesSpec

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The reader substitutes nullValue for empty fields. A sentinel keeps quoted empty strings from also becoming null.
_NULL_SENTINEL = "\ufffe"


def _build_csv_options(grain: TimeGranularity | None) -> dict:
    return _CSV_DIALECT | ({"timestampNTZFormat": grain.value} if grain else {})


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    grain: TimeGranularity | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV files, failing on any malformed line and converting NaN to null.

    Without a ``schema``, types are inferred in an extra pass; with one, every header must match its
    columns in order. ``grain`` selects the timestamp format. ``options`` are passed to Spark's
    reader: ``multiLine=True`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    reader = spark.read.options(
        **_build_csv_options(grain), mode="FAILFAST", enforceSchema=False, **options
    )
    return without_nan(reader.csv(path, schema, inferSchema=schema is None))


def read_exported_csv(
    spark: SparkSession, path: str, schema: str, grain: TimeGranularity | None = None
) -> DataFrame:
    """Read :func:`write_csv` output, preserving line breaks and distinguishing empty strings from nulls."""
    return read_csv(
        spark,
        path,
        schema,
        grain,
        multiLine=True,
        lineSep="\n",
        nullValue=_NULL_SENTINEL,
    )


def read_csv_series(
    spark: SparkSession, path: str, schema: str | None = None
) -> tuple[DataFrame, SeriesSpec]:
    """Read CSV files as a single time series, ordered by the date in the first column."""
    df = read_csv(spark, path, schema)
    date_col = df.columns[0]
    return df.withColumn(date_col, to_date(date_col)), SeriesSpec((), (date_col,))


def write_csv(
    df: DataFrame,
    base_dir: str,
    name: str,
    order_by: Sequence[str],
    grain: TimeGranularity | None = None,
) -> str:
    """Overwrite ``<base_dir>/<name>`` with CSV files whose rows, in file name order, are sorted by ``order_by``."""
    path = f"{base_dir}/{name}"
    df.orderBy(*order_by).write.options(**_build_csv_options(grain)).csv(
        path, mode="overwrite"
    )
    return path
