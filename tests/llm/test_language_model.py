import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lagline.llm.jobs import language_model_scores
from lagline.llm.language_model import (
    NgramModel,
    compute_discounts,
    score_texts,
    train_ngram_model,
)
from lagline.llm.tasks import hash_columns
from tests.llm.support import (
    documents,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, to_pandas

START, END = ("start",), ("end",)


def ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(ascii_lower(text or "")) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceModel:
    """Dictionary-based reference implementation of an n-gram model with modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, self.levels = order, {}
        self.unigrams = Counter(gram for text in texts for gram in ngrams(text, 1))
        counts = Counter(gram for text in texts for gram in ngrams(text, order))
        for n in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            discounts = compute_discounts([count_of_counts[k] for k in (1, 2, 3, 4)])
            totals = Counter()
            backoff_mass = defaultdict(float)
            for gram, count in counts.items():
                totals[gram[:-1]] += count
                backoff_mass[gram[:-1]] += discounts[min(count, 3)]
            self.levels[n] = counts, discounts, totals, backoff_mass
            counts = Counter(gram[1:] for gram in counts)

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.unigrams) + 1)
        (counts, discounts, totals, backoff_mass), lower_order_prob = self.levels[
            len(gram)
        ], self.probability(gram[1:])
        if not totals[gram[:-1]]:
            return lower_order_prob
        return (
            counts[gram]
            - discounts[min(counts[gram], 3)]
            + backoff_mass[gram[:-1]] * lower_order_prob
        ) / totals[gram[:-1]]

    def scores(self, text):
        token_counts = [self.unigrams[token] for token in ngrams(text, 1)]
        smoothed_total = self.unigrams.total() + len(self.unigrams) + 1
        log_prob = sum(
            math.log10(self.probability(gram)) for gram in ngrams(text, self.order)
        )
        unigram_log_prob = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(token_counts)),
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    train_rows = make_edge_case_rows()
    unseen_rows = [(500, generate_text("unseen", 300)), (501, "quite unknown words")]
    model = train_ngram_model(documents(spark, train_rows), order, shard_bytes=50_000)
    reference = ReferenceModel([text for _, text in train_rows], order)
    scored_df = score_texts(documents(spark, train_rows + unseen_rows), model).drop(
        "text"
    )
    assert_same_rows(
        scored_df,
        [
            (doc_id, *reference.scores(text))
            for doc_id, text in train_rows + unseen_rows
        ],
    )
    for context in (
        ngrams(generate_text("usual", 9), order)[5][:-1],
        ("unseen",) * (order - 1),
    ):
        assert sum(
            reference.probability(context + token)
            for token in [*reference.unigrams, ("?",)]
        ) == pytest.approx(1)


def test_job_excludes_held_out_documents_from_training(spark, data_root):
    rows = read_rows(f"{data_root}/sf0.001", "documents", "doc_id", "text")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference = ReferenceModel(
        [text for doc_id, text in rows if not held_out[doc_id]], 3
    )
    scored = language_model_scores(spark, f"{data_root}/sf0.001").toArrow()
    assert set(scored["train_tokens"].to_pylist()) == {reference.unigrams.total()}
    assert_same_rows(
        scored.drop_columns("train_tokens"),
        [(n, held_out[n], *reference.scores(text)) for n, text in rows],
    )


def test_saved_model_gives_shuffled_text_higher_perplexity(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        [f"w{word}" for word in np.cumsum(rng.choices([1, 2, 3], k=80)) % 200]
        for _ in range(120)
    ]
    trained_model = train_ngram_model(
        documents(spark, enumerate(map(" ".join, texts[:100]))), 2, str(tmp_path)
    )
    model = NgramModel.load(spark, str(tmp_path))
    eval_rows = [(0, " ".join(words)) for words in texts[100:]]
    eval_rows += [(1, " ".join(rng.sample(words, 80))) for words in texts[100:]]
    perplexity = (
        to_pandas(score_texts(documents(spark, eval_rows), model))
        .groupby("doc_id")
        .perplexity
    )
    assert (
        model == trained_model and perplexity.max()[0] < 6 and perplexity.min()[1] > 100
    )

    pairs = np.indices((1000, 1000), np.uint64).reshape(2, -1)
    positions = model.grams[1].lookup(
        pairs[:, np.argsort(hash_columns(pairs, pairs.shape[1]))]
    )[0]
    assert positions[positions >= 0].tolist() == list(range(sum(model.grams[1].sizes)))
    with pytest.raises(FileExistsError):
        train_ngram_model(documents(spark, []), 2, str(tmp_path))


def test_empty_training_corpus_gives_perplexity_of_one(spark):
    model = train_ngram_model(documents(spark, []), 2)
    assert_same_rows(
        score_texts(documents(spark, [(1, "a b")]), model),
        [(1, "a b", 3, 0, 0.0, 0.0, 1.0)],
    )


def test_computes_discounts_from_count_of_counts():
    np.testing.assert_allclose(compute_discounts([100, 50, 20, 10]), [0, 0.5, 1.4, 2])
    for degenerate_counts in ([0, 0, 0, 0], [5, 2, 0, 1], [100, 1, 50, 1]):
        np.testing.assert_allclose(
            compute_discounts(degenerate_counts), [0, 0.5, 1, 1.5]
        )
