"""Pipeline from raw documents to packed training sequences: quality filtering, exact and near dedup, then packing.

Each stage writes its output as Parquet to shared storage, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from lagline.llm.corpus import read_corpus, get_tokenizer_path
from lagline.llm.exact_dedup import exact_duplicates
from lagline.llm.frames import filter_kept_rows, deduplicate_by_id_and_text
from lagline.llm.jobs import CONTEXT_TOKENS, WORD_TOKENIZER
from lagline.llm.near_dedup import near_duplicates
from lagline.llm.packing import pack_documents
from lagline.llm.quality import judge_quality
from lagline.session import resolve_output_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with all columns unchanged.

    Null and empty texts are dropped. Duplicate rows get the same result, and a null language uses the base rules.
    """
    return filter_kept_rows(docs, judge_quality, "text", "lang")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id, with all columns unchanged.

    A null text is treated as empty. If several rows have the same id and text, only one is kept.
    """
    return deduplicate_by_id_and_text(
        filter_kept_rows(docs, exact_duplicates, "doc_id", "text"), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (similarity >= 0.8), with all columns unchanged.

    Texts without words match nothing and are kept, as are all rows that tie for a cluster's smallest id.
    """
    return filter_kept_rows(docs, near_duplicates, "doc_id", "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all documents into chunks of token ids and assign each to a sequence. A null text yields one end token."""
    chunks = pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER), CONTEXT_TOKENS)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the last stage.

    Each stage writes to a new directory named after it under ``output_dir``, which defaults to shared
    storage. No stage truncates long texts, and empty input produces empty output.
    """
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs
