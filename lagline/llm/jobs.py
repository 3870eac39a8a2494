"""Jobs that run the operators with production settings on a data directory's ``documents`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from lagline.llm.byte_bpe import decode_ids, encode_texts, load_ranks
from lagline.llm.corpus import read_corpus, get_tokenizer_path
from lagline.llm.exact_dedup import exact_duplicates
from lagline.llm.frames import text_or_empty
from lagline.llm.html_extraction import extract_main_text
from lagline.llm.language_model import score_texts, train_ngram_model
from lagline.llm.near_dedup import near_duplicates
from lagline.llm.packing import pack_documents
from lagline.llm.quality import judge_quality
from lagline.llm.token_counts import count_tokens
from lagline.llm.url_filter import RULES_SCHEMA, apply_url_rules
from lagline.llm.warc import read_archives, resolve_revisits, write_archives
from lagline.session import resolve_output_dir, create_small_df

BYTE_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the URL filter rules to every page. URLs that match no rule are allowed."""
    verdicts_df = apply_url_rules(
        read_corpus(spark, data_dir, "pages"),
        create_small_df(spark, URL_RULES, RULES_SCHEMA),
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by five-word shingle similarity, keeping the smallest ID in each group."""
    groups_df = near_duplicates(read_corpus(spark, data_dir, "documents"), threshold)
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article of every page as plain text."""
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Score every document with an n-gram model trained on the corpus, holding out one in seven documents."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs_df = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_ngram_model(docs_df.where(~is_held_out), order, output_dir)
    scored_df = score_texts(docs_df, model).withColumn(
        "train_tokens", lit(model.train_tokens).cast("bigint")
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored_df.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level BPE, and hash the IDs and decoded text."""
    ranks = load_ranks(get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return decode_ids(
        encode_texts(read_corpus(spark, data_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in every document and flag documents that exceed the context length."""
    docs_df = read_corpus(spark, data_dir, "documents").withColumn(
        "n_bytes", octet_length(text_or_empty("text"))
    )
    counts_df = count_tokens(docs_df, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select(
        "doc_id", col("n_bytes").cast("bigint"), "n_tokens", over_limit, "n_chunks"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into context-length sequences and return each piece with a checksum of its token IDs."""
    docs_df = read_corpus(spark, data_dir, "documents")
    pieces_df = pack_documents(
        docs_df, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), CONTEXT_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, keeping the largest ID in each group."""
    docs_df = read_corpus(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(text_or_empty("text"), 256)
    )
    return exact_duplicates(docs_df).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back to build an index."""
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    index_df = resolve_revisits(read_archives(spark, archive_dir))
    return index_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition and language-distance metrics for every document, and flag which documents to keep."""
    quality_df = judge_quality(read_corpus(spark, data_dir, "documents"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "char_distance", "word_distance"
    )
