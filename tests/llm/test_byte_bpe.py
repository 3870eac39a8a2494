from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lagline.llm.byte_bpe import (
    SPLIT_PATTERN,
    _MergeTable,
    _MergeState,
    decode_ids,
    encode_texts,
    load_ranks,
)
from lagline.llm.corpus import get_tokenizer_path
from lagline.llm.jobs import BYTE_TOKENIZER, byte_bpe_round_trip
from lagline.session import create_small_df
from tests.llm.support import documents, make_edge_case_rows, generate_text, read_rows
from tests.support import assert_same_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "byte_bpe_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    ranks = load_ranks(get_tokenizer_path(name))
    unicode_text = "".join(
        f"a{chr(code)} {chr(code)}{chr(code)}1" for code in range(0x800)
    )
    stress_texts = [
        "a" * 5001,
        " " * 3001 + "x",
        "ab" * 2000,
        generate_text(0, 2000).replace(" ", "").replace(".", ""),
        unicode_text,
    ]
    rows = make_edge_case_rows() + list(enumerate(stress_texts, 200))
    encode = make_reference_encoder(ranks)
    expected = [
        (doc_id, text, encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        decode_ids(encode_texts(documents(spark, rows), ranks), ranks), expected
    )


def test_pretokenization_matches_tiktoken_for_all_code_points(spark):
    # Every byte merges with a following "a" or "1", so the token IDs reveal any pre-token boundary between them.
    pairs = [bytes([byte]) + suffix for byte in range(256) for suffix in (b"a", b"1")]
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    probes = [
        f"{chr(code)}a {chr(code)}1 "
        for code in range(0x110000)
        if not 0xD800 <= code < 0xE000
    ]
    rows = [
        (start, "".join(probes[start : start + 4096]))
        for start in range(0, len(probes), 4096)
    ]
    encode = make_reference_encoder(ranks)
    encoded = encode_texts(documents(spark, rows), ranks).toArrow().to_pylist()
    assert len(encoded) == len(rows)
    assert [row["doc_id"] for row in encoded if row["ids"] != encode(row["text"])] == []


def test_round_trip_job_returns_digests_of_ids_and_decoded_bytes(spark, given_dir):
    encode = make_reference_encoder(load_ranks(get_tokenizer_path(BYTE_TOKENIZER)))
    expected = []
    for doc_id, text in read_rows(given_dir, "documents", "doc_id", "text"):
        ids = encode(text)
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    sha256(x.encode()).hexdigest()
                    for x in (",".join(map(str, ids)), text)
                ),
            )
        )
    assert_same_rows(byte_bpe_round_trip(spark, given_dir), expected)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=30), max_size=10),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, words):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    token_ids = _MergeState(_MergeTable(ranks), [word.encode() for word in words]).run()
    assert token_ids.to_pylist() == list(map(make_reference_encoder(ranks), words))


def test_edge_case_ids_decode_to_null_or_raw_bytes(spark):
    cases = [
        (None, None),
        ([], b""),
        ([255, 0], b"\xff\x00"),
        ([1, None], None),
        ([-1], None),
        ([256], None),
    ]
    ids_df = create_small_df(
        spark,
        [(i, ids) for i, (ids, _) in enumerate(cases)],
        "n int, ids array<bigint>",
    )
    assert_same_rows(
        decode_ids(ids_df.coalesce(1), BYTE_RANKS),
        [(i, *case) for i, case in enumerate(cases)],
    )
    with pytest.raises(ValueError):
        encode_texts(documents(spark, []), {b"a": 0})
