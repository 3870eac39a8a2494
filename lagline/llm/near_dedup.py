"""Near-duplicate detection with b-bit MinHash signatures, a multi-index Hamming join and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from lagline.llm.components import connected_components, link_within_groups
from lagline.llm.frames import left_join_lookup, salt, text_or_empty
from lagline.llm.hamming import (
    CHUNK_SYMBOLS,
    SYMBOL_BITS,
    HammingIndex,
    cluster_by_hamming_distance,
)
from lagline.llm.tasks import (
    EncodedWords,
    sizes_to_offsets,
    hash_columns,
    hash_vocabulary,
    slice_by_bytes,
    run_offsets,
    split_words,
    concat_ranges,
)
from lagline.operators.joins import BROADCAST_BYTES, materialize_with_size
from lagline.session import materialize

_SKETCH_SCHEMA = "n_shingles bigint, signature array<bigint>"
_SHINGLE_BATCH_SIZE = 512
_BLOCK_BYTES_PER_ITEM = 2048


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_items: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle. Adds ``n_shingles``, ``component_id`` (the smallest id in the row's connected component,
    including its own) and ``kept`` (whether ``component_id`` equals the row's id).

    Identical texts are deduplicated into one item. The Hamming join clusters items by signature, and candidate
    pairs within each cluster are verified against the texts, so there are no false positives. A pair exactly at
    the threshold falls outside the join radius with probability at most ``miss_rate``, and more similar pairs
    far less often. A task compares at most twice ``block_items`` items at a time, which does not affect the result.

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated. Rows that share
    an id are each evaluated on their own text, and duplicate rows get the same result. ``component_id`` is null
    only if the component has no non-null id.
    """
    index = build_index_for_threshold(threshold, miss_rate)
    doc_id = col(id_column)
    text = text_or_empty(text_column)
    digest = unhex(sha2(text, 256))
    hashed_docs = docs.select(
        doc_id.alias("id"), digest.alias("digest"), text.alias("text")
    )

    sketches = hashed_docs.select(
        "id",
        "digest",
        octet_length("text").alias("bytes"),
        _minhash_sketch(index, shingle_words),
    )
    items = sketches.groupBy(
        "digest", "bytes", "sketch.n_shingles", "sketch.signature"
    ).agg(F.min("id").alias("id"), collect_set(salt(docs, "id")).alias("salts"))
    items = materialize(items.withColumn("item", monotonically_increasing_id()))
    clusters = cluster_by_hamming_distance(
        items.where("n_shingles > 0").select("item", "signature"), index, block_items
    )

    matcher_factory = partial(
        _build_jaccard_matcher,
        width=shingle_words,
        threshold=Fraction(threshold).limit_denominator(10**6),
    )
    candidates = _join_member_texts(items.join(clusters, "item"), hashed_docs)
    components = connected_components(
        link_within_groups(
            candidates, matcher_factory, block_items * _BLOCK_BYTES_PER_ITEM
        )
    )

    lookup = items.join(
        components.select("item.item", "component"), "item", "left"
    ).withColumn("salt", explode("salts"))
    component_id = coalesce("component.id", "id").alias("component_id")
    lookup = lookup.select(
        struct("digest", "salt").alias("key"), "n_shingles", component_id
    )
    result = left_join_lookup(
        docs, struct(digest.alias("digest"), salt(docs, doc_id).alias("salt")), lookup
    )
    result = result.withColumn(
        "component_id",
        when(col("n_shingles") > 0, col("component_id")).otherwise(doc_id),
    )
    return result.withColumn("kept", doc_id.eqNullSafe(col("component_id")))


def build_index_for_threshold(threshold: float, miss_rate: float) -> HammingIndex:
    """Return the index with the shortest signatures whose false negative rate at ``threshold`` is at most ``miss_rate``.

    A pair is missed when its Hamming distance exceeds the radius. Symbols differ independently, so the distance
    is binomially distributed. Each chunk tolerates well above its expected number of mismatches.
    """
    if not 0.5 <= threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "threshold must be from 0.5 to 1, and miss_rate between 0 and 1"
        )
    p_mismatch = (1 - threshold) * (1 - 2.0**-SYMBOL_BITS)
    for num_chunks in count(1):
        index = HammingIndex(num_chunks, errors=int(1.6 * CHUNK_SYMBOLS * p_mismatch))
        n = index.symbols
        tail_probs = (
            comb(n, d) * p_mismatch**d * (1 - p_mismatch) ** (n - d)
            for d in range(index.radius + 1, n + 1)
        )
        if sum(tail_probs) <= miss_rate:
            return index


def _join_member_texts(clustered_items: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Join each cluster member to one copy of its text, with an ``item`` struct that sorts by id, nulls last.

    The join key includes the id, so duplicate texts do not create a hot key.
    """
    join_key = struct("id", "digest").alias("key")
    members = clustered_items.select(
        join_key,
        col("component").alias("group"),
        struct(isnull("id").alias("nameless"), "id", "item").alias("item"),
        greatest("bytes", lit(_BLOCK_BYTES_PER_ITEM)).alias("weight"),
        (clustered_items["item"] == clustered_items["component"]).alias("is_anchor"),
    )
    members, size_bytes = materialize_with_size(members)
    texts = hashed_docs.select(join_key, col("text").alias("payload"))
    joined = texts.join(
        broadcast(members) if size_bytes <= BROADCAST_BYTES else members, "key"
    )
    return materialize(joined.drop("key").distinct())


def _build_shingles(
    words: EncodedWords, width: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each text's shingle offsets and one array of word codes per shingle position, padded with an unused code."""
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    lengths = np.repeat(word_counts, shingle_counts)
    pad_code = len(words.vocabulary)
    codes_by_position = (
        np.where(i < lengths, words.codes.take(starts + i, mode="clip"), pad_code)
        for i in range(width)
    )
    return sizes_to_offsets(shingle_counts), codes_by_position


def _minhash_sketch(index: HammingIndex, width: int) -> Column:
    """Compute the distinct shingle count and MinHash signature (8 bits per minimum hash) of the ``text`` column."""
    seeds = hash_columns([np.arange(index.symbols, dtype=np.uint64)], index.symbols)
    multipliers = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    increments = seeds.astype(np.uint32)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        word_hashes = hash_vocabulary(words.vocabulary)
        offsets, codes_by_position = _build_shingles(words, width)
        shingle_hashes = hash_columns(
            (word_hashes[codes] for codes in codes_by_position), offsets[-1]
        )
        shingle_counts = np.zeros(len(texts), np.int64)
        minhashes = np.full((len(texts), index.symbols), 0xFFFFFFFF, np.uint32)
        for row, row_minhashes in enumerate(minhashes):
            row_hashes = np.sort(shingle_hashes[offsets[row] : offsets[row + 1]])
            row_hashes = row_hashes[run_offsets(row_hashes)[:-1]].astype(np.uint32)
            shingle_counts[row] = len(row_hashes)
            for start in range(0, len(row_hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    row_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                permuted += increments
                np.minimum(row_minhashes, permuted.min(axis=0), out=row_minhashes)
        # Minimum hashes have leading zeros, so mix the bits before extracting the symbol.
        symbols = (minhashes * np.uint32(0x9E3779B1)) >> np.uint32(32 - SYMBOL_BITS)
        chunks = symbols.reshape(-1, CHUNK_SYMBOLS).astype(np.int64) @ (
            1 << SYMBOL_BITS * np.arange(CHUNK_SYMBOLS)
        )
        signatures = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * index.chunks, chunks
        )
        return pa.StructArray.from_arrays(
            [pa.array(shingle_counts), signatures], ["n_shingles", "signature"]
        )

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            sketch_batch(texts[row_slice])
            for texts in batches
            for row_slice in slice_by_bytes(texts)
        )

    return arrow_udf(sketch_batches, _SKETCH_SCHEMA)("text").alias("sketch")


def _build_jaccard_matcher(
    texts: list[str], width: int, threshold: Fraction
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact Jaccard similarity predicate over ``texts``. Shingles get unique ids rather than hashes."""
    words = split_words(pc.ascii_lower(pa.array(texts, pa.string())))
    offsets, codes_by_position = _build_shingles(words, width)
    shingle_ids = next(codes_by_position).astype(np.int64)
    for codes in codes_by_position:
        shingle_ids = np.unique(
            shingle_ids * (len(words.vocabulary) + 1) + codes, return_inverse=True
        )[1]
    postings = np.sort(
        shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), np.diff(offsets))
    )
    shingle_ids, doc_indices = np.divmod(
        postings[run_offsets(postings)[:-1]], len(texts)
    )
    set_sizes = np.bincount(doc_indices)
    doc_freqs = np.diff(run_offsets(shingle_ids))

    # Only shingles found in multiple texts contribute to intersections. Multiply their incidence matrix in blocks.
    doc_indices = doc_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets, intersection_sizes = sizes_to_offsets(doc_freqs), np.zeros(
        (len(texts), len(texts)), np.int32
    )
    for start in range(0, len(doc_freqs), _SHINGLE_BATCH_SIZE):
        counts = doc_freqs[start : start + _SHINGLE_BATCH_SIZE]
        block = np.zeros((len(texts), len(counts)), np.float32)
        block[
            doc_indices[offsets[start] : offsets[start + len(counts)]],
            np.repeat(np.arange(len(counts)), counts),
        ] = 1
        intersection_sizes += (block @ block.T).astype(np.int32)

    def matches(query: int, candidates: np.ndarray) -> np.ndarray:
        overlap = intersection_sizes[query, candidates].astype(np.int64)
        return (
            overlap * threshold.denominator
            >= (set_sizes[query] + set_sizes[candidates] - overlap)
            * threshold.numerator
        )

    return matches
