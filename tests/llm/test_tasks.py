import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagline.llm.tasks import (
    sizes_to_offsets,
    factorize,
    hash_words_in_texts,
    sort_with_indices,
)


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(
            st.integers(0, 20),
            st.integers(2**64 - 20, 2**64 - 1),
            st.integers(0, 2**64 - 1),
        )
    )
)
def test_sorts_and_factorizes_values_differing_only_in_low_bits(numbers):
    values = np.array(numbers, np.uint64)
    sorted_values, indices = sort_with_indices(values)
    assert sorted_values.tolist() == sorted(numbers) and np.array_equal(
        indices, np.argsort(values, kind="stable")
    )
    distinct, codes = factorize(values)
    assert (
        distinct.tolist() == sorted(set(numbers))
        and distinct[codes].tolist() == numbers
    )


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_word_hashes_are_consistent_and_do_not_collide(kind):
    # Synthetic words that differ by a single character or only in length.
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(140)
        for char in "ab\0\x1c\xa0"
        for suffix_len in (0, 9)
    ]
    texts = [
        "",
        " ",
        " ".join(words),
        "",
        "\t\n\v\f\r".join(reversed(words)),
        "a",
        "b ",
    ]
    hashes, offsets = hash_words_in_texts(pa.array(["left out", *texts], kind)[1:])
    words_per_text = [text.encode().split() for text in texts]
    word_hash_pairs = set(zip(sum(words_per_text, []), hashes.tolist(), strict=True))
    assert (
        len(word_hash_pairs)
        == len(set(words) | {"a", "b"})
        == len(set(hashes.tolist()))
    )
    assert np.array_equal(offsets, sizes_to_offsets(list(map(len, words_per_text))))
