import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagline.llm.corpus import get_tokenizer_path
from lagline.llm.jobs import WORD_TOKENIZER, packed_pieces
from lagline.llm.packing import assemble_sequences, pack_documents
from lagline.llm.packing_plan import enumerate_patterns, fit_repeat_counts, plan_packing
from tests.llm.support import documents, make_edge_case_rows, read_rows
from tests.llm.test_token_counts import load_reference_encoder
from tests.support import assert_same_rows


def split_into_pieces(rows, capacity):
    encode = load_reference_encoder(WORD_TOKENIZER)
    for doc_id, text in rows:
        ids = np.array([*encode(text or ""), 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def check_sequence_lengths(placements, capacity):
    """Assert that each sequence's pieces are contiguous and within capacity, and return the token count per sequence."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_splits_packs_and_assembles_edge_case_rows(spark):
    rows = (
        make_edge_case_rows()
        + [(200 + n, "a " * n) for n in (62, 63, 64, 127)]
        + [(300, "same length")] * 500
    )
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(WORD_TOKENIZER), capacity=64
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), list(split_into_pieces(rows, 64))
    )
    check_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect(), 64
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_job_packing_efficiency_exceeds_99_percent(spark, given_dir):
    packed_df = packed_pieces(spark, given_dir)
    rows = read_rows(given_dir, "documents", "doc_id", "text")
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1])) for piece in split_into_pieces(rows, 2048)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        np.mean(
            check_sequence_lengths(
                packed_df.select("sequence_id", "offset", "length").collect(), 2048
            )
        )
        > 0.99 * 2048
    )


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=24))
def test_plan_assigns_each_piece_exactly_once(counts):
    ranks, placements = [], []
    for (
        length,
        first_rank,
        end_rank,
        first_sequence,
        per_sequence,
        offset,
    ) in plan_packing(np.array([0, *counts])):
        for i in range(end_rank - first_rank):
            ranks.append((length, first_rank + i))
            placements.append(
                (
                    first_sequence + i // per_sequence,
                    offset + i % per_sequence * length,
                    length,
                )
            )
    assert sorted(ranks) == [
        (length, rank)
        for length, count in enumerate(counts, 1)
        for rank in range(count)
    ]
    assert (
        sum(
            2 * n_tokens <= len(counts)
            for n_tokens in check_sequence_lengths(placements, len(counts))
        )
        <= 1
    )


def test_pattern_packing_beats_best_fit_at_scale():
    # Best-fit decreasing would pair 45 with 45 and need one-sixth more sequences.
    histogram = np.bincount([45, 30, 25], minlength=101) * 10**12
    slots = plan_packing(histogram)
    assert (
        max(
            slot.first_sequence + (slot.end_rank - slot.first_rank) // slot.per_sequence
            for slot in slots
        )
        == 10**12
    )


def test_repeat_counts_are_non_negative_least_squares_optimum():
    histogram = np.r_[0, np.random.default_rng(0).integers(0, 1000, 20)] * (
        np.arange(21) != 7
    )
    patterns = enumerate_patterns(histogram)
    candidates = combinations_with_replacement(
        [n for n in range(20, -1, -1) if n != 7], 3
    )
    assert sorted(map(tuple, patterns)) == sorted(
        pattern for pattern in candidates if sum(pattern) == 20
    )
    matrix = np.stack(
        [np.bincount(pattern, minlength=21)[1:] for pattern in patterns], axis=1
    )
    repeats = fit_repeat_counts(patterns, histogram)
    gradient = matrix.T @ (matrix @ repeats - histogram[1:])
    assert (
        repeats.min() >= 0
        and gradient.min() > -0.01
        and gradient[repeats > 0] == pytest.approx(0, abs=0.01)
    )
