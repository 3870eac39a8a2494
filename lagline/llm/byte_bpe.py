"""Byte-level BPE encoding and decoding, with merges vectorized over batches of documents."""

from __future__ import annotations

import base64
import heapq
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from lagline.llm.frames import text_or_empty
from lagline.llm.tasks import (
    sizes_to_offsets,
    map_file,
    broadcast_per_worker,
    slice_by_bytes,
    release_memory,
    run_offsets,
)

# Standard pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MERGE_BATCH_BYTES = 16 << 20
_OUTPUT_BATCH_BYTES = 1 << 20
_PAIR_BATCH_SIZE = 500_000
# A code point that is unassigned in every Unicode version.
_NONCHARACTER = "\uffff"


def load_ranks(path: str) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a ``.tiktoken`` file. A token's rank is also its id."""
    lines = map_file(path).to_pybytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each text, without special tokens.

    Each match of ``pattern``, which must have no capturing groups, is a word. A word in the vocabulary becomes
    a single token. Otherwise, the adjacent pair that forms the lowest-ranked token is merged repeatedly,
    leftmost first on ties. Each task encodes the distinct words of about 16 MB of documents at a time, so no
    shuffle is needed. Null and empty texts produce no ids, and long texts and words are never truncated.
    Letter and digit classes in the pattern follow the Unicode version supported by the tokenizer libraries.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("every single byte must be a token")
    get_merge_table = broadcast_per_worker(docs.sparkSession, _MergeTable, dict(ranks))
    unsupported_chars = _unsupported_char_class()

    def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
        word_to_index = defaultdict(count().__next__)
        word_indices = [
            np.fromiter(map(word_to_index.__getitem__, words), np.int32)
            for words in _split(texts, pattern, unsupported_chars)
        ]
        merge_state = _MergeState(get_merge_table(), map(str.encode, word_to_index))
        word_to_index.clear()
        encoded_words = merge_state.run()
        del merge_state
        release_memory()
        for batch_slice in slice_by_bytes(texts, _OUTPUT_BATCH_BYTES):
            words = encoded_words.take(np.concatenate(word_indices[batch_slice]))
            yield pa.ListArray.from_arrays(
                words.offsets.take(
                    sizes_to_offsets(list(map(len, word_indices[batch_slice])))
                ),
                words.values,
            )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, _MERGE_BATCH_BYTES):
                yield from encode_batch(texts[batch_slice])

    return docs.withColumn(
        "ids", arrow_udf(encode_batches, "array<int>")(text_or_empty(text_column))
    )


def decode_ids(
    df: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes for each list of token ids, which may not be valid UTF-8.

    A null list, or a list containing a null or unknown id, decodes to null. An empty list decodes to empty bytes.
    """
    get_decode_table = broadcast_per_worker(
        df.sparkSession, _build_decode_table, dict(ranks)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_table = get_decode_table()
        unknown_id = len(decode_table) - 1
        for id_lists in batches:
            for start, stop in pairwise(
                run_offsets(
                    id_lists.offsets.to_numpy()[:-1] // _OUTPUT_BATCH_BYTES
                ).tolist()
            ):
                chunk = id_lists[start:stop]
                ids = chunk.flatten().fill_null(unknown_id).to_numpy()
                offsets = pa.array(
                    sizes_to_offsets(chunk.value_lengths().fill_null(0).to_numpy()),
                    pa.int32(),
                )
                token_bytes = decode_table.take(
                    np.minimum(ids.view(np.uint32), unknown_id)
                )
                yield pc.binary_join(
                    pa.ListArray.from_arrays(
                        offsets, token_bytes, mask=chunk.is_null()
                    ),
                    b"",
                )
            release_memory()

    return df.withColumn(
        "decoded",
        arrow_udf(decode_batches, "binary")(col(ids_column).cast("array<int>")),
    )


@cache
def _unsupported_char_class() -> str:
    """Build a character class of the letters and digits that ``regex`` supports but the tokenizer libraries don't yet."""
    alphanumerics = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    normalizer = tokenizers.normalizers.Replace(tokenizers.Regex(r"[\p{L}\p{N}]+"), "")
    code_points = np.array(
        sorted(map(ord, normalizer.normalize_str(alphanumerics) + _NONCHARACTER))
    )
    ranges = pairwise(run_offsets(code_points - np.arange(len(code_points))))
    return (
        "["
        + "".join(
            f"{chr(code_points[start])}-{chr(code_points[stop - 1])}"
            for start, stop in ranges
        )
        + "]"
    )


def _split(
    texts: pa.Array, pattern: str, unsupported_chars: str
) -> Iterator[list[str]]:
    """Split each text into words, treating characters in ``unsupported_chars`` as unassigned code points."""
    word_regex = regex.compile(pattern)
    for text, has_unsupported in zip(
        texts, pc.match_substring_regex(texts, unsupported_chars).to_pylist()
    ):
        original = text.as_py()
        if has_unsupported:
            masked = regex.sub(unsupported_chars, _NONCHARACTER, original)
            yield [
                original[match.start() : match.end()]
                for match in word_regex.finditer(masked)
            ]
        else:
            yield word_regex.findall(original)


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build an array of token bytes indexed by id, with a trailing null for unknown ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


class _MergeTable:
    """Lookup table of all mergeable token pairs. ``none`` is the "no token" sentinel and ranks after every token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.none = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (ranks.get(token[:split_pos]), ranks.get(token[split_pos:]), rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
        )
        pairs = sorted(split for split in splits if None not in split)
        left_ids, right_ids, self._merged = np.array(
            [*pairs, (self.none,) * 3], np.int64
        ).T.copy()
        self._keys = left_ids << 32 | right_ids

    def rank_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids.astype(np.int64) << 32 | right_ids
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._merged[indices], self.none)


class _MergeState:
    """Distinct words stored as one linked list of tokens, with an inverted index of mergeable pairs.

    Every word has a sentinel node before and after it. The index maps each merge rank to the positions of its
    pairs. Entries are invalidated lazily rather than removed: an entry is stale once it disagrees with ``pending``.
    """

    def __init__(self, merge_table: _MergeTable, words: Iterable[bytes]) -> None:
        self.merges = merge_table
        buffer = bytearray(b" ")
        separators = array("q", [0])
        whole_word_ids = {}
        for word in words:
            # A word that is already in the vocabulary occupies a single node.
            if word in merge_table.ranks:
                whole_word_ids[len(buffer)], word = merge_table.ranks[word], word[:1]
            buffer += word + b" "
            separators.append(len(buffer) - 1)
        self.gaps = np.array(separators)
        self.tokens = merge_table.byte_ids[np.frombuffer(buffer, np.uint8)]
        self.tokens[self.gaps] = merge_table.none
        self.tokens[list(whole_word_ids)] = list(whole_word_ids.values())
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.pending = np.full(len(positions), merge_table.none, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []

    def run(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        for batch in np.array_split(
            self.before[1:], len(self.tokens) // _PAIR_BATCH_SIZE + 1
        ):
            self._enlist(batch)
        while self.due:
            rank = heapq.heappop(self.due)
            candidates = np.concatenate(self.index.pop(rank))
            candidates = np.sort(candidates[self.pending[candidates] == rank])
            if len(candidates):
                self._apply(rank, candidates[run_offsets(candidates)[:-1]])
        token_positions = np.flatnonzero(self.tokens != self.merges.none)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, self.gaps), self.tokens[token_positions]
        )

    def _enlist(self, positions: np.ndarray) -> None:
        ranks = self.merges.rank_of(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.pending[positions] = ranks
        order = np.argsort(ranks)[: np.count_nonzero(ranks != self.merges.none)]
        positions, ranks = positions[order], ranks[order]
        offsets = run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.due, rank)
            self.index[rank].append(positions[start:stop])

    def _apply(self, rank: int, candidates: np.ndarray) -> None:
        left_pos = candidates
        overlaps = self.after[candidates[:-1]] == candidates[1:]
        if overlaps.any():
            # In a run of overlapping pairs such as "aaaa", merge every other pair.
            indices = np.arange(len(candidates))
            left_pos = candidates[
                (
                    indices
                    - np.maximum.accumulate(np.where(np.r_[True, overlaps], 0, indices))
                )
                % 2
                == 0
            ]
        should_defer = len(left_pos) > 1 and self._opens_earlier_merge(rank, left_pos)
        if should_defer:
            left_pos = left_pos[run_offsets(np.searchsorted(self.gaps, left_pos))[:-1]]

        right_pos = self.after[left_pos]
        self.tokens[left_pos] = rank
        self.tokens[right_pos] = self.pending[right_pos] = self.merges.none
        self.after[left_pos] = self.after[right_pos]
        self.before[self.after[right_pos]] = left_pos
        self._enlist(
            np.concatenate(
                (candidates if should_defer else left_pos, self.before[left_pos])
            )
        )

    def _opens_earlier_merge(self, rank: int, left_pos: np.ndarray) -> bool:
        """Check whether a new token would enable a lower-ranked merge, which must precede its word's other merges."""
        merged_ids = np.full(len(left_pos), rank)
        prev_ids = self.tokens[self.before[left_pos]]
        next_ids = self.tokens[self.after[self.after[left_pos]]]
        prev_ids[1:][self.before[left_pos[1:]] == self.after[left_pos[:-1]]] = rank
        return (
            self.merges.rank_of(
                np.concatenate((prev_ids, merged_ids)),
                np.concatenate((merged_ids, next_ids)),
            ).min()
            < rank
        )
