import random
import unicodedata
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lagline.llm.corpus import get_tokenizer_path
from lagline.llm.jobs import WORD_TOKENIZER, document_token_counts
from lagline.llm.token_counts import count_tokens
from lagline.llm.tokenizing import JsonTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = random.Random(3)
    encode = load_reference_encoder(name)
    fragments = [
        *EDGE_CASE_TEXTS[1:],
        "'ll",
        "''s",
        "12345",
        "\u0301" * 5,
        "<|endoftext|>",
        " ",
        "and so on ",
    ]
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(60)] + [
        generate_text(n, 90)[: 395 + n] for n in range(110)
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 200))
    counts = count_tokens(
        documents(spark, rows),
        get_tokenizer_path(name),
        chunk_chars=200,
        overlap_chars=100,
    ).toArrow()
    assert_same_rows(
        counts.drop_columns("n_chunks"),
        [(*row, len(encode(row[1] or ""))) for row in rows],
    )
    assert max(counts["n_chunks"].to_pylist()) > 100


def test_overlap_grows_until_chunks_align(spark):
    texts = [
        generate_text(0, 1500),
        f"{generate_text(1, 700)} {'ab' * 150} {generate_text(2, 700)}",
    ]
    texts += ["xy" * 3000, "a" + " " * 5000 + "b", "😀é" * 900]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), get_tokenizer_path(WORD_TOKENIZER), 200, 100
    )
    n_tokens, n_chunks = zip(
        *counts_df.orderBy("doc_id").select("n_tokens", "n_chunks").collect()
    )
    assert list(n_tokens) == list(
        map(len, map(load_reference_encoder(WORD_TOKENIZER), texts))
    )
    assert n_chunks[0] > 40 and 1 < n_chunks[1] < 8 and n_chunks[2:] == (1, 1, 9)


def test_job_counts_tokens_in_provided_documents(spark, given_dir):
    encode = load_reference_encoder(WORD_TOKENIZER)
    rows = read_rows(given_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), n := len(encode(text)), n > 2048)
        for doc_id, text in rows
    ]
    assert_same_rows(document_token_counts(spark, given_dir).drop("n_chunks"), expected)


@pytest.fixture(scope="module")
def encoders():
    with open(get_tokenizer_path(WORD_TOKENIZER), "rb") as file:
        return JsonTokenizer(file.read()), load_reference_encoder(WORD_TOKENIZER)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(),
            st.text(st.characters(max_codepoint=127)),
            st.text("'sStTlLrevmd .!1<"),
        )
    )
)
def test_per_word_encoding_matches_reference_encoder(encoders, texts):
    tokenizer, reference_encode = encoders
    encoded = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    assert tokenizer._word_by_word and [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded
    ] == list(map(reference_encode, texts))


def test_unicode_normalisation_and_pretokenization_match_reference_encoder(encoders):
    tokenizer, reference_encode = encoders
    characters = [
        chr(codepoint)
        for codepoint in (
            *range(0xD800),
            *range(0xE000, 0x10500),
            *range(0x10500, 0x110000, 499),
        )
    ]
    texts = [
        f"A{c}{c}1{c}!{c} {unicodedata.normalize('NFD', c)} \uac00{c}"
        for c in characters
    ]
    encoded = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, encoded)
        if np.frombuffer(ids, "<u4").tolist() != reference_encode(text)
    ] == []


def test_word_encodings_are_cached_across_case_and_punctuation():
    with open(get_tokenizer_path(WORD_TOKENIZER), "rb") as file:
        tokenizer = JsonTokenizer(file.read())
    tokenizer._library = library_spy = Mock(wraps=tokenizer._library)
    text = "größe Größe, GRÖßE. word Word, WORD. word,größe."
    for _ in range(2):
        assert np.frombuffer(
            tokenizer.encode(pa.array([text]))[0].as_py(), "<u4"
        ).tolist() == load_reference_encoder(WORD_TOKENIZER)(text)
    assert (library_spy.model.tokenize.call_count, library_spy.encode.call_count) == (
        4,
        0,
    )
