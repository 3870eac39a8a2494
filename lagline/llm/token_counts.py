"""Exact token counts. Very large documents are tokenized as overlapping chunks whose counts are then merged."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    count,
    every,
    get,
    lag,
    length,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    when,
)

from lagline.llm.frames import left_join_lookup, unique_column_name, text_or_empty
from lagline.llm.tasks import (
    ddl_to_arrow_schema,
    rows_to_batches,
    slice_by_bytes,
    batches_to_rows,
)
from lagline.llm.tokenizing import ID_BYTES, TokenSpans, Tokenizer, broadcast_tokenizer
from lagline.session import materialize, repartition_for_compute

_CHUNKS_SCHEMA = "key bigint, number int, n_tokens bigint, head map<string,int>, tail map<string,int>"
_OVERLAP_GROWTH_FACTOR = 8


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under a ``.json`` or ``.model`` tokenizer.

    No special tokens are added. Special token strings within a text are handled by the tokenizer's library.
    Also adds ``n_chunks``. A text of up to ``chunk_chars`` characters is one chunk and is counted without a shuffle.

    Longer texts are split into chunks that overlap by ``overlap_chars`` and are distributed across tasks.
    Adjacent chunks are merged at a word boundary where both produce the same offsets and ids for the whole word
    on either side. No token crosses such a boundary, and tokenizers find words from left to right, so from that
    point on the later chunk's tokens match those of the full text. If any overlap has no such boundary, the text
    is retried with wider overlaps, if necessary until it fits in one chunk. The count is therefore always exact.

    Null and empty texts have zero tokens. No id column is required, and duplicate rows are counted separately.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError(
            "overlap_chars must be positive and at most half of chunk_chars"
        )
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    text = text_or_empty(text_column)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_bytes(texts):
                yield pc.divide(
                    pc.binary_length(get_tokenizer().encode(texts[batch_slice])).cast(
                        pa.int64()
                    ),
                    ID_BYTES,
                )

    is_large = (octet_length(text) > chunk_chars) & (length(text) > chunk_chars)
    small_docs = docs.where(~is_large).withColumn(
        "n_tokens", arrow_udf(count_batch_tokens, "bigint")(text)
    )
    row_id_column = unique_column_name(docs, "row")
    large_docs = materialize(
        docs.where(is_large).withColumn(row_id_column, monotonically_increasing_id())
    )

    pending = large_docs.select(col(row_id_column).alias("key"), text.alias("text"))
    aligned_counts = []
    while True:
        chunks = _tokenize_chunks(
            _split_into_chunks(pending, chunk_chars, overlap_chars),
            get_tokenizer,
            chunk_chars,
            overlap_chars,
        )
        merged_counts = materialize(_merge_chunk_counts(chunks))
        aligned_counts.append(merged_counts.where("aligned").drop("aligned"))
        unaligned = merged_counts.where("NOT aligned")
        if unaligned.count() == 0:
            break
        pending = materialize(pending.join(unaligned, "key", "semi"))
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap_chars)
    large_with_counts = left_join_lookup(
        large_docs, col(row_id_column), reduce(DataFrame.union, aligned_counts)
    ).drop(row_id_column)
    return large_with_counts.unionByName(
        small_docs.withColumn("n_chunks", lit(1).cast("bigint"))
    )


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks starting every ``stride`` characters, dropping a last chunk that fits in the overlap."""
    # A regex scans the text once, whereas each substring call would rescan it from the start.
    chunk_array = regexp_extract_all(
        "text", lit(f"(?s)(?=(.{{1,{stride + overlap}}}+)).{{1,{stride}}}+"), 1
    )
    chunks = texts.select("key", posexplode(chunk_array).alias("number", "text"))
    return repartition_for_compute(
        chunks.where((col("number") == 0) | (length("text") > overlap)), "key", "number"
    )


def _tokenize_chunks(
    chunks: DataFrame, get_tokenizer: Callable[[], Tokenizer], stride: int, overlap: int
) -> DataFrame:
    """Count each chunk's tokens, and map each boundary in its two overlaps to the token count a merge there drops."""
    schema = ddl_to_arrow_schema(_CHUNKS_SCHEMA)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, chunk_index, text in batches_to_rows(batches):
            tokenizer = get_tokenizer()
            spans, margin = tokenizer.spans(text), tokenizer.longest_special + 1
            head = dict(_find_overlap_boundaries(spans, 0, overlap, margin))
            tail = {
                signature: len(spans.ids) - n_before
                for signature, n_before in _find_overlap_boundaries(
                    spans, stride, overlap, margin
                )
            }
            yield key, chunk_index, len(spans.ids), head, tail

    return chunks.mapInArrow(
        lambda batches: rows_to_batches(tokenize_partition(batches), schema),
        _CHUNKS_SCHEMA,
    )


def _find_overlap_boundaries(
    spans: TokenSpans, overlap_start: int, overlap: int, margin: int
) -> Iterator[tuple[str, int]]:
    """Yield, per word boundary in the overlap, a signature both chunks must match and the number of preceding tokens.

    The words on both sides must be at least ``margin`` characters from the ends of the overlap, where a word or
    special token string may be truncated.
    """
    ids, offsets, word_bounds = spans
    if not ids:
        return
    first = bisect_left(
        word_bounds,
        overlap_start + margin,
        hi=len(word_bounds) - 1,
        key=lambda i: offsets[i][0],
    )
    last = bisect_right(
        word_bounds,
        overlap_start + overlap - margin,
        lo=1,
        key=lambda i: offsets[i - 1][1],
    )
    candidates = word_bounds[first:last]
    for start, boundary, stop in zip(candidates, candidates[1:], candidates[2:]):
        if offsets[boundary - 1][1] <= offsets[boundary][0]:
            relative_offsets = (
                offsets[start][0] - overlap_start,
                offsets[boundary][0] - overlap_start,
                offsets[stop - 1][1] - overlap_start,
            )
            yield f"{relative_offsets}{ids[start:boundary]}{ids[boundary:stop]}", boundary


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum each text's token counts without double counting, and flag whether every overlap has a common boundary."""
    with_previous_tail = chunks.withColumn(
        "tail", lag("tail").over(Window.partitionBy("key").orderBy("number"))
    )
    common_boundary = get(array_intersect(map_keys("tail"), map_keys("head")), 0)
    overlap_tokens = when(col("number") == 0, 0).otherwise(
        col("tail")[common_boundary] + col("head")[common_boundary]
    )
    return with_previous_tail.groupBy("key").agg(
        F.sum(col("n_tokens") - overlap_tokens).alias("n_tokens"),
        count("*").alias("n_chunks"),
        every(overlap_tokens.isNotNull()).alias("aligned"),
    )
