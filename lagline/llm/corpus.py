"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lagline.session import repartition_for_compute
from lagline.sources.files import stored_bytes

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}

_SMALL_TABLE_BYTES_PER_CORE = 16 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Text processing is CPU-intensive, so a small table with fewer files than cores is repartitioned by id.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < n_cores
        and stored_bytes(spark, path) < n_cores * _SMALL_TABLE_BYTES_PER_CORE
    ):
        return repartition_for_compute(df, df.columns[0])
    return df


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
