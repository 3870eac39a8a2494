"""Document quality filters in pure Spark SQL, based on repetition and divergence from per-language reference profiles."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    array_sort,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    octet_length,
    percentile,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from lagline.llm.frames import unique_column_name, text_or_empty, flatten_struct
from lagline.operators.joins import join_group_stats
from lagline.operators.ordering import top_k_per_group
from lagline.session import materialize

# In Java regexes, whitespace is the space character and the control characters from tab to carriage return.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
_COMMON_WORD_LETTERS = 5
_MIN_SENTENCE_BYTES = 20
# Profile word weights are integers up to _FULL_WEIGHT. Each text is capped at _MAX_WEIGHTED_WORDS full-weight words.
_FULL_WEIGHT = 1024
_MAX_WEIGHTED_WORDS = 1000
_MAX_FAMILIES = 10_000
_MARK_COLUMNS = tuple(f"mark_{i}" for i in range(5))
# Character classes. Two cover most prose: whitespace, and lowercase or caseless letters together with digits.
# The others are uppercase letters, sentence punctuation, and a catch-all for everything else.
_LOWERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_COMMON_CHARS_PATTERN = rf"[\s{_LOWERCASE_LETTERS}\p{{N}}]++"
# Fast path: a class of literal characters is a single table lookup, so this strips most common characters much faster.
_COMMON_ASCII_PATTERN = f"[{ascii_lowercase} ]+"
_MARKED_CLASSES = (r"[\p{Lu}\p{Lt}]", r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}、。，]""")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Attributes:
        min_words: Documents with fewer words fail the base rules.
        max_repeat_percent: Documents with a higher percentage of words in repeated windows fail the base rules.
        max_char_distance: Maximum Jensen-Shannon distance between character-class histograms.
        max_word_distance: Maximum Jensen-Shannon distance between word histograms, which have one bin for each
            of the language's common words and one for all other words.
        min_chars: The character distance check is skipped for texts with fewer characters.
        min_words_to_compare: The word distance check is skipped for texts with fewer words.
        noise_factor: Allowance for sampling noise, which is larger in shorter texts. This multiple of the
            expected divergence is added to the square of each distance threshold.
        common_words: Number of most frequent words per language that get their own histogram bin.
        min_reference_words: Languages with fewer words in the reference corpus get no profile.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.15
    max_word_distance: float = 0.2
    min_chars: int = 100
    min_words_to_compare: int = 30
    noise_factor: float = 2.5
    common_words: int = 12
    min_reference_words: int = 2000


def build_language_profiles(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Build one profile row per ``lang`` with enough text: ``char_shares``, ``common_words`` and ``word_shares``.

    Reads the whole corpus, weighted so that low-quality and duplicate texts cannot skew a profile. Repetitive
    texts are excluded from word counts. Texts that share one of several sentence MinHashes, as duplicates and
    almost all near duplicates do, form a family, and each of the largest families is downweighted to count as one
    text. A character class's share is its median, computed in thousandths. Common words are the most frequent
    words of up to five lowercase letters, with ties broken alphabetically; the last word share covers all other
    words. A null or empty language gets no profile.
    """
    texts = docs.select(
        text_or_empty(lang_column).alias("lang"),
        text_or_empty(text_column).alias("text"),
    )
    sentences = F.filter(
        split("text", r"\."),
        lambda sentence: octet_length(sentence) >= _MIN_SENTENCE_BYTES,
    )
    hashes = transform(sentences, lambda sentence: xxhash64(sentence))
    texts = _with_struct_evaluated_once(
        texts.where("lang != '' AND text != ''"), "sentences", hashes=hashes
    )
    minhash_template = "coalesce(array_min(transform(sentences.hashes, hash -> xxhash64(hash, {}))), xxhash64(text)) AS {}"
    texts = texts.selectExpr(
        "lang",
        "text",
        *(
            minhash_template.format(*seed_and_name)
            for seed_and_name in enumerate(_MARK_COLUMNS)
        ),
    )

    with_char_parts = _with_struct_evaluated_once(
        texts, "parts", **_char_parts(col("text"))
    )
    parts = col("parts")
    shares = [floor(1000 * count / parts["chars"]) for count in _char_histogram(parts)]
    doc_profiles = materialize(
        with_char_parts.select("lang", *_MARK_COLUMNS, array(*shares).alias("shares"))
    )
    family_sizes = (
        doc_profiles.select(
            explode(array_distinct(array(*_MARK_COLUMNS))).alias("mark")
        )
        .groupBy("mark")
        .count()
    )
    family_sizes = materialize(
        family_sizes.where("count > 1")
        .orderBy(desc("count"), "mark")
        .limit(_MAX_FAMILIES)
    )

    medians = (
        percentile(col("shares")[i], 0.5, col("weight")) for i in range(len(shares))
    )
    char_profiles = (
        _with_family_weights(doc_profiles, family_sizes)
        .groupBy("lang")
        .agg(array(*medians).alias("medians"))
    )
    char_shares = transform(
        "medians", lambda median: try_divide(median, _array_sum(col("medians")))
    )
    word_profiles = _find_common_words(_with_family_weights(texts, family_sizes), rules)
    return char_profiles.select("lang", char_shares.alias("char_shares")).join(
        word_profiles, "lang"
    )


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Compute quality metrics over each full text and flag the documents that pass as ``kept``.

    Words are split on ASCII whitespace. Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in five-word windows that occur
    more than once) and ``base_failed``. ``char_distance`` and ``word_distance`` are Jensen-Shannon distances,
    from 0 to 1, to the language's profile in ``references``. The profiles must come from
    :func:`build_language_profiles` with the same rules, and are built from ``docs`` by default. A document is
    kept if it passes the base rules and both distance thresholds.

    A null or empty text has no words and fails the base rules. A distance is null, and its check is skipped, if
    the text is too short or its language is null or has no profile. A value exactly at a threshold passes. Rows
    are evaluated independently, so duplicate rows get the same result. Runtime is O(n log n) in a text's word count.
    """
    if references is None:
        references = build_language_profiles(docs, rules, text_column, lang_column)
    lang_key, profile_column, metrics_column = (
        unique_column_name(docs, prefix) for prefix in ("lang", "usual", "work")
    )
    df = docs.withColumn(lang_key, text_or_empty(lang_column))
    profiles = references.select(
        col("lang").alias(lang_key),
        struct(*references.drop("lang").columns).alias(profile_column),
    )
    df = join_group_stats(
        df, df.select(lang_key).distinct().join(profiles, lang_key, "left"), [lang_key]
    )
    text = text_or_empty(text_column)
    profile = col(profile_column)
    metrics = col(metrics_column)

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    df = _with_struct_evaluated_once(
        df, metrics_column, words=_extract_words(text), lines=lines, **_char_parts(text)
    )
    common_words = (get(profile["common_words"], i) for i in range(rules.common_words))
    common_word_counts = array(
        *(
            size(metrics["words"]) - array_size(array_remove(metrics["words"], word))
            for word in common_words
        )
    )
    df = _with_struct_evaluated_once(
        df,
        metrics_column,
        n_words=size(metrics["words"]).cast("bigint"),
        word_chars=metrics["word_chars"],
        n_symbols=_count_matches(_SYMBOL_PATTERN, metrics["rest"]),
        n_dup_lines=(
            size(metrics["lines"]) - size(array_distinct(metrics["lines"]))
        ).cast("bigint"),
        chars=metrics["chars"],
        classes=array(*_char_histogram(metrics)),
        windows=_window_hashes(metrics["words"]),
        common=common_word_counts,
    )
    n_words = metrics["n_words"]
    word_distance = _jensen_shannon_distance(
        _append_remainder(array_compact(metrics["common"]), n_words),
        n_words,
        profile["word_shares"],
    )
    char_distance = _jensen_shannon_distance(
        metrics["classes"], metrics["chars"], profile["char_shares"]
    )
    df = _with_struct_evaluated_once(
        df,
        metrics_column,
        **{
            name: metrics[name]
            for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines")
        },
        n_repeat_words=_count_repeated_words(metrics["windows"]),
        char_distance=when(metrics["chars"] >= max(rules.min_chars, 1), char_distance),
        word_distance=when(
            n_words >= max(rules.min_words_to_compare, 1), word_distance
        ),
    )

    def exceeds_threshold(
        distance_column: str,
        threshold: float,
        degrees_of_freedom: int,
        sample_size: Column,
    ) -> Column:
        expected_divergence = try_divide(
            lit(degrees_of_freedom / (8 * math.log(2))), sample_size
        )
        return coalesce(
            col(distance_column) ** 2
            > threshold**2 + rules.noise_factor * expected_divergence,
            lit(False),
        )

    df = flatten_struct(df.drop(lang_key, profile_column), metrics_column)
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    chars_failed = exceeds_threshold(
        "char_distance", rules.max_char_distance, len(_MARKED_CLASSES) + 1, length(text)
    )
    words_failed = exceeds_threshold(
        "word_distance", rules.max_word_distance, rules.common_words, n_words
    )
    return df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | chars_failed | words_failed),
        }
    )


def _with_family_weights(texts: DataFrame, family_sizes: DataFrame) -> DataFrame:
    """Add a ``weight`` column inversely proportional to the size of each text's largest near-duplicate family."""
    for column in _MARK_COLUMNS:
        texts = texts.join(
            broadcast(family_sizes.toDF(column, f"n_{column}")), column, "left"
        )
    return texts.withColumn(
        "weight",
        ceil(
            _FULL_WEIGHT
            / greatest(lit(1), *(f"n_{column}" for column in _MARK_COLUMNS))
        ),
    )


def _find_common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute ``common_words`` and ``word_shares`` for each language whose weighted word count meets the minimum."""
    words = col("split.words")
    short_words = col("split.short")
    total = col("total")
    texts = _with_struct_evaluated_once(
        texts, "split", words=_extract_words(col("text"))
    )
    candidates = F.filter(words, lambda word: length(word) <= _COMMON_WORD_LETTERS)
    texts = _with_struct_evaluated_once(texts, "split", n=size(words), short=candidates)
    # Drop repetitive texts. By Heaps' law, prose has far more distinct words than this.
    diverse_texts = texts.where(
        size(array_distinct(short_words)) >= sqrt(size(short_words))
    )
    diverse_texts = diverse_texts.withColumn(
        "weight", expr(f"ceil(weight / greatest(split.n / {_MAX_WEIGHTED_WORDS}, 1))")
    )
    # A null sentinel word accumulates each language's total and sorts first.
    counts = diverse_texts.selectExpr(
        "lang", "weight", "split.n", "explode(array_append(split.short, NULL)) AS word"
    )
    counts = counts.groupBy("lang", "word").agg(
        expr("sum(weight * if(word IS NULL, n, 1)) AS count")
    )
    counts = counts.where(
        col("word").isNull() | col("word").rlike(rf"^[{_LOWERCASE_LETTERS}]++\z")
    )
    top_words = (
        top_k_per_group(
            counts, ["lang"], [desc("count"), asc("word")], rules.common_words + 1
        )
        .groupBy("lang")
        .agg(
            F.max("count").alias("total"),
            array_sort(
                collect_list(when(col("word").isNotNull(), struct("word", "count")))
            ).alias("common"),
        )
    )
    shares = transform(
        _append_remainder(col("common.count"), total), lambda count: count / total
    )
    eligible_langs = top_words.where(total >= rules.min_reference_words * _FULL_WEIGHT)
    return eligible_langs.select(
        "lang", col("common.word").alias("common_words"), shares.alias("word_shares")
    )


def _with_struct_evaluated_once(
    df: DataFrame, name: str, **fields: Column
) -> DataFrame:
    """Add a struct column evaluated once per row. Catalyst cannot inline later expressions or filters past a generator.

    The struct is projected first, because a generator's own arguments would be interpreted rather than compiled.
    """
    record = struct(*(value.alias(key) for key, value in fields.items()))
    return df.withColumn(name, record).withColumn(name, explode(array(name)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _count_matches(pattern: str, text: Column) -> Column:
    return regexp_count(text, lit(pattern)).cast("bigint")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _append_remainder(counts: Column, total: Column) -> Column:
    return array_append(counts.cast("array<double>"), total - _array_sum(counts))


def _char_parts(text: Column) -> dict[str, Column]:
    """Return a text's length with and without whitespace, and the characters left after stripping the common classes."""
    return {
        "chars": length(text).cast("bigint"),
        "word_chars": length(regexp_replace(text, r"\s", "")).cast("bigint"),
        "rest": regexp_replace(
            regexp_replace(text, _COMMON_ASCII_PATTERN, ""), _COMMON_CHARS_PATTERN, ""
        ),
    }


def _char_histogram(parts: Column) -> list[Column]:
    """Count the characters in each class, using the fields from :func:`_char_parts`."""
    n_uncommon = length(parts["rest"])
    class_counts = [
        _count_matches(pattern, parts["rest"]) for pattern in _MARKED_CLASSES
    ]
    return [
        parts["chars"] - parts["word_chars"],
        parts["word_chars"] - n_uncommon,
        *class_counts,
        n_uncommon - sum(class_counts),
    ]


def _jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between a histogram and a distribution."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q)) / 2).otherwise(0.0)

    terms = zip_with(
        counts,
        shares,
        lambda count, share: half_kl_term(count / total, share)
        + half_kl_term(share, count / total),
    )
    return sqrt(F.abs(_array_sum(terms)))


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash of each five-word window within a text by combining 1-, 2- and 4-gram hashes."""

    def combine_hashes(prefixes: Column, suffixes: Column, prefix_words: int) -> Column:
        suffixes = F.slice(suffixes, prefix_words + 1, size(suffixes))
        return zip_with(
            prefixes, suffixes, lambda prefix, suffix: xxhash64(prefix, suffix)
        )

    def hash_five_grams(unigrams: Column) -> Column:
        return _let(
            combine_hashes(unigrams, unigrams, 1),
            lambda bigrams: combine_hashes(
                combine_hashes(bigrams, bigrams, 2), unigrams, 4
            ),
        )

    hashes = _let(transform(words, lambda word: xxhash64(word)), hash_five_grams)
    return F.slice(hashes, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. If there are duplicates, sort by hash to make them adjacent."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(_WINDOW_WORDS)
        return _array_sum(
            transform(starts, lambda start, i: least(start - get(starts, i - 1), width))
        )

    sorted_windows = sort_array(
        transform(
            windows,
            lambda window_hash, start: struct(
                window_hash.alias("hash"), start.alias("start")
            ),
        )
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return (
        when(
            has_repeats,
            _let(_let(sorted_windows, find_repeated_starts), count_covered_words),
        )
        .otherwise(0)
        .cast("bigint")
    )
