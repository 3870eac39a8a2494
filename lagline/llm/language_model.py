"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained and applied in Spark.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending one end token.
Contexts that extend before the first word are padded with a start token. No n-grams are pruned.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length

from lagline.llm.frames import text_or_empty, with_struct_fields
from lagline.llm.hash_arrays import (
    RUNS_SCHEMA,
    HashArray,
    ShardCache,
    build_shard_runs,
    write_hash_arrays,
)
from lagline.llm.tasks import (
    ddl_to_arrow_schema,
    rows_to_batches,
    factorize,
    hash_words_in_texts,
    slice_by_bytes,
)
from lagline.session import resolve_output_dir
from lagline.sources.files import list_dir, publish_text, read_text

_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"
_MANIFEST = "model.json"
_BATCH_BYTES = 6 << 20
# A token's id is its vocabulary index plus 2, so frequent tokens have small ids. Unknown words get id 1.
_START, _FIRST_ID = 0, 2
_END_HASH = 0
# Discounts for counts of 0, 1, 2 and 3+, used when there are too few rare n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


class _TokenBatch(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. Codes index a one-row matrix of distinct token hashes."""

    hashes: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class NgramModel:
    """A handle to a model on shared storage. Holds only paths and sizes.

    Attributes:
        vocabulary: Every token with its count.
        grams: One n-gram table per order, starting at 1. The highest order stores occurrence counts, and lower
            orders store continuation counts (the number of distinct preceding tokens). Lower-order n-grams are
            also the contexts of the next order, so they have four extra columns: the sum of the counts of the
            n-grams that extend them, and how many of those counts are 1, 2 and 3+.
    """

    vocabulary: HashArray
    grams: Sequence[HashArray]

    @property
    def train_tokens(self) -> int:
        return self.vocabulary.total

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load the model that :func:`train_ngram_model` saved to ``folder``."""
        manifest = json.loads(read_text(spark, f"{folder}/{_MANIFEST}"))
        return cls(
            HashArray(**manifest["vocabulary"]),
            [HashArray(**table) for table in manifest["grams"]],
        )


def train_ngram_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 12 << 20,
    text_column: str = "text",
) -> NgramModel:
    """Count the n-grams in all texts and save the model to a new ``folder`` accessible to every executor.

    Each table has one shard per ``shard_bytes`` of text, which bounds memory per task. A null or blank text is
    a single end token, duplicate rows are each counted, and long texts are not truncated. Empty input yields
    a model that assigns probability 1 to every text. Words are keyed by full 64-bit hashes and n-grams by
    truncated hashes, which collide in about one lookup in 250 million.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    schema = ddl_to_arrow_schema(RUNS_SCHEMA)
    folder = resolve_output_dir(spark, folder, "ngram-model")
    if _MANIFEST in list_dir(spark, folder):
        raise FileExistsError(f"{folder} already holds a model")
    texts = docs.select(text_or_empty(text_column).alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    num_shards = max(
        spark.sparkContext.defaultParallelism, -(-text_bytes // shard_bytes)
    )

    def compute_partial_counts(
        count_fn: Callable[[pa.Array, ShardCache], Iterator[tuple]],
    ) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_cache = {}
            for batch in batches:
                for row_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
                    yield from rows_to_batches(
                        count_fn(batch["text"][row_slice], shard_cache), schema
                    )

        return texts.mapInArrow(count_partition, RUNS_SCHEMA)

    def count_words(text_batch: pa.Array, _: ShardCache) -> Iterator[tuple]:
        hashes, counts = np.unique(_hash_tokens(text_batch)[0], return_counts=True)
        return build_shard_runs(
            hashes[None], counts[None].astype(np.uint64), num_shards
        )

    (vocabulary,) = write_hash_arrays(
        compute_partial_counts(count_words),
        [HashArray(f"{folder}/words", 1, 1, ranked=True)],
        num_shards,
    )

    def count_ngrams(text_batch: pa.Array, shard_cache: ShardCache) -> Iterator[tuple]:
        tokens = _tokenize(text_batch)
        grams = _build_ngrams(
            tokens,
            _to_token_ids(vocabulary.lookup(tokens.hashes, shard_cache)[0]),
            order,
        )
        return build_shard_runs(
            grams[:, :-1], np.ones((1, len(tokens.codes)), np.uint8), num_shards
        )

    tables = [
        HashArray(f"{folder}/grams-{n}", n, 1 if n == order else 5, tail_bytes=4)
        for n in range(order, 0, -1)
    ]
    model = NgramModel(
        vocabulary,
        write_hash_arrays(
            compute_partial_counts(count_ngrams),
            tables,
            num_shards,
            _derive_lower_order,
        )[::-1],
    )
    publish_text(spark, folder, _MANIFEST, json.dumps(asdict(model)))
    return model


def score_texts(
    docs: DataFrame, model: NgramModel, text_column: str = "text"
) -> DataFrame:
    """Score each full text without a shuffle, using model files memory-mapped on the worker.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10 probability under an add-one
    smoothed unigram model), ``score`` (log10 probability under the n-gram model) and ``perplexity``. All unknown
    words map to one extra vocabulary entry. A null or blank text is scored as a single end token.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shard_cache = {}
        return (
            _score(model, _tokenize(texts[row_slice]), shard_cache)
            for texts in batches
            for row_slice in slice_by_bytes(texts)
        )

    return with_struct_fields(
        docs, arrow_udf(score_batches, _SCORES_SCHEMA)(text_or_empty(text_column))
    )


def compute_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if all(counts_of_counts):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimates = [
            n - (n + 1) * scale * counts_of_counts[n] / counts_of_counts[n - 1]
            for n in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array(_FALLBACK_DISCOUNTS)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token and the offsets that delimit each text's tokens."""
    hashes, offsets = hash_words_in_texts(pc.ascii_lower(texts))
    return np.insert(hashes, offsets[1:], _END_HASH), offsets + np.arange(len(offsets))


def _tokenize(texts: pa.Array) -> _TokenBatch:
    hashes, offsets = _hash_tokens(texts)
    unique_hashes, codes = factorize(hashes)
    return _TokenBatch(unique_hashes[None], codes, offsets)


def _to_token_ids(vocab_indices: np.ndarray) -> np.ndarray:
    """Convert vocabulary indices to token ids and append the start token's id."""
    ids = np.append(vocab_indices + _FIRST_ID, _START)
    return ids.astype(np.min_scalar_type(ids.max()))


def _predecessor_indices(tokens: _TokenBatch) -> np.ndarray:
    """Return the index of each token's predecessor. The start token is stored last and is its own predecessor."""
    indices = np.arange(-1, len(tokens.codes))
    indices[tokens.bounds] = -1
    return indices


def _build_ngrams(tokens: _TokenBatch, ids: np.ndarray, order: int) -> np.ndarray:
    """Return the token ids of the n-gram ending at each token, in text order, then an n-gram of only start tokens."""
    grams = np.empty((order, len(tokens.codes) + 1), ids.dtype)
    predecessors = _predecessor_indices(tokens)
    grams[-1] = ids.take(np.append(tokens.codes, -1))
    for position in reversed(range(order - 1)):
        grams[position] = grams[position + 1].take(predecessors)
    return grams


def _derive_lower_order(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Derive the next lower order from distinct n-grams: continuation counts for suffixes, context stats for prefixes."""
    # The n-gram of only start tokens serves only as a context and has count 0.
    grams = grams.compress(counts[0], axis=1)
    count = counts[0].compress(counts[0])
    increments = np.zeros((5, 2, len(count)), count.dtype)
    increments[0, 0], increments[1:, 1] = 1, (count, count == 1, count == 2, count > 2)
    return np.concatenate((grams[1:], grams[:-1]), axis=1), increments.reshape(5, -1)


def _score(model: NgramModel, tokens: _TokenBatch, shard_cache: ShardCache) -> pa.Array:
    vocab_indices, (frequencies,) = model.vocabulary.lookup(tokens.hashes, shard_cache)
    vocab_size = sum(model.vocabulary.sizes)
    unigrams = model.grams[0]
    ids = _to_token_ids(vocab_indices)
    predecessors = _predecessor_indices(tokens)[:-1]
    num_outcomes = vocab_size + 1
    max_order_grams = _build_ngrams(tokens, ids, len(model.grams))

    # A token's context is the lower-order n-gram ending at its predecessor, so each order needs only one lookup.
    probability = np.full(len(tokens.codes), 1 / num_outcomes)
    counts_of_counts = list(unigrams.rarest[:2])
    # There are few distinct rows of counts, so values that depend only on a row are computed once per row.
    context_stats = np.array(
        [[unigrams.total, *counts_of_counts, vocab_size - sum(counts_of_counts)]]
    ).T
    context_indices = np.zeros(1, np.intp)
    for order, grams in enumerate(model.grams, 1):
        rows, row_indices = grams.lookup_rows(
            ids[None] if order == 1 else max_order_grams[-order:], shard_cache
        )
        if order == 1:
            row_indices = row_indices.take(np.append(tokens.codes, -1))
        discounts = compute_discounts(grams.rarest)
        total = context_stats[0].take(context_indices)
        backoff_mass = sum(map(np.multiply, discounts[1:], context_stats[1:])).take(
            context_indices
        )
        count = np.minimum(rows[0].take(row_indices[:-1]), total)
        smoothed_count = (
            count - discounts.take(np.minimum(count, 3)) + backoff_mass * probability
        )
        # For an unseen context, back off to the lower-order probability.
        np.divide(smoothed_count, total, out=probability, where=total > 0)
        context_stats = rows[1:]
        context_indices = row_indices.take(predecessors)

    token_counts = np.diff(tokens.bounds)
    starts = tokens.bounds[:-1]
    unigram_log_probs = np.log10(
        (frequencies + 1) / (model.train_tokens + num_outcomes)
    )
    score = np.add.reduceat(np.log10(probability), starts)
    fields = {
        "n_tokens": token_counts,
        "n_known": np.add.reduceat(
            (frequencies > 0)[tokens.codes], starts, dtype=np.int64
        ),
        "base_score": np.add.reduceat(unigram_log_probs[tokens.codes], starts),
        "score": score,
        "perplexity": 10 ** (-score / token_counts),
    }
    return pa.record_batch(fields).to_struct_array()
