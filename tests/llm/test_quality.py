import random
import unicodedata
from collections import Counter

import numpy as np
import pytest

from lagline.llm.jobs import quality_verdicts
from lagline.llm.quality import judge_quality, build_language_profiles
from lagline.session import create_small_df
from tests.llm.support import (
    COMMON_WORDS,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, to_pandas

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def documents(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string, lang string")


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def jensen_shannon_distance(counts, reference_probs):
    distributions = np.array([np.divide(counts, sum(counts)), reference_probs])
    ratios = np.divide(
        distributions,
        distributions.mean(axis=0),
        out=np.ones_like(distributions),
        where=distributions > 0,
    )
    return np.sqrt((distributions * np.log2(ratios)).sum() / 2)


def test_base_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "<#> ", "\n", " \r\n"], k=n))
        for n in range(150)
    ]
    texts += [" ".join([*"abcde", *map(str, range(n)), *"abcde"]) for n in (39, 40)] + [
        "x " * 50_000
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 200))
    quality_df = judge_quality(documents(spark, [(*row, None) for row in rows]))
    expected = [
        (doc_id, *(metrics := compute_base_metrics(text)), not metrics[-1], None, None)
        for doc_id, text in rows
    ]
    assert_same_rows(
        quality_df.select(
            "doc_id", *BASE_METRIC_COLUMNS, "kept", "char_distance", "word_distance"
        ),
        expected,
    )


def test_only_corrupted_text_diverges_from_language_profile(spark):
    # Simulate low-quality documents by deliberately corrupting clean text.
    text = generate_text("junk", 300)
    corrupted_texts = [
        text.upper(),
        text.replace(" ", "$$$ "),
        text.replace(" ", " | "),
    ]
    corrupted_texts.append(
        " ".join(
            word
            for word in generate_text("rare", 600).split()
            if word not in COMMON_WORDS
        )
    )
    clean_texts = [generate_text(seed, 10 + 4 * seed) for seed in range(100)]
    rows = [
        (doc_id, text, "en")
        for doc_id, text in enumerate(corrupted_texts + clean_texts)
    ]
    rows += [
        (200, "A B C D E F G H I J", "en"),
        (201, corrupted_texts[0], "rare language"),
        (202, corrupted_texts[0], ""),
    ]
    docs_df = documents(spark, rows)
    quality_pdf = to_pandas(judge_quality(docs_df)).set_index("doc_id")
    assert (
        sorted(quality_pdf.index[~quality_pdf.kept]) == [0, 1, 2, 3]
        and not quality_pdf.base_failed.any()
    )
    assert (
        quality_pdf.loc[[200, 201, 202], ["char_distance", "word_distance"]]
        .isna()
        .all(axis=None)
    )

    (profile,) = build_language_profiles(docs_df).collect()
    for doc_id, text, _ in rows[:4] + rows[20:30]:
        word_counts, categories = Counter(text.split()), Counter(
            map(unicodedata.category, text)
        )
        common_word_counts = [word_counts[word] for word in profile.common_words]
        char_bins = (
            categories["Zs"],
            categories["Ll"],
            categories["Lu"],
            categories["Po"],
            categories["Sc"] + categories["Sm"],
        )
        word_bins = [*common_word_counts, word_counts.total() - sum(common_word_counts)]
        expected = jensen_shannon_distance(
            char_bins, profile.char_shares
        ), jensen_shannon_distance(word_bins, profile.word_shares)
        assert tuple(
            quality_pdf.loc[doc_id, ["char_distance", "word_distance"]]
        ) == pytest.approx(expected)


def test_language_profile_deduplicates_and_excludes_repetitive_texts(spark):
    clean_texts = [generate_text(seed, 100) for seed in range(30)]
    texts = [*clean_texts, *[clean_texts[0]] * 63, "spam " * 5000, None]
    (profile,) = build_language_profiles(
        documents(spark, [(0, text, "en") for text in texts])
    ).collect()
    word_counts = Counter(" ".join(clean_texts).split())
    assert profile.common_words == sorted(COMMON_WORDS)
    assert profile.word_shares[:-1] == [
        word_counts[word] / word_counts.total() for word in profile.common_words
    ]


def test_near_duplicate_spam_does_not_skew_language_profile(spark):
    spam_text = generate_text("junk", 200).replace(" ", " | buy ")
    texts = [generate_text(seed, 300) for seed in range(40)] + [
        replace_random_words(spam_text, seed, 2) for seed in range(400)
    ]
    quality_df = judge_quality(
        documents(spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)])
    )
    assert sorted(to_pandas(quality_df.where("kept")).doc_id) == list(range(40))


def test_quality_verdicts_agree_with_labels(spark, given_dir):
    labelled_pdf = to_pandas(quality_verdicts(spark, given_dir)).merge(
        to_pandas(f"{given_dir}/labels.parquet")
    )
    assert labelled_pdf.query("quality == 1 and not base_failed").kept.mean() > 0.995
    assert labelled_pdf.query("quality == 0").kept.mean() < 0.05
