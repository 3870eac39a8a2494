"""Wrappers for using public tokenizer files in Spark tasks: batch encoding, plus token offsets and word boundaries."""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from lagline.llm.tasks import (
    sizes_to_offsets,
    map_file,
    broadcast_per_worker,
    run_offsets,
    split_words,
)

ID_BYTES = 4

_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 64
# Preprocessing for BPE with end-of-word markers: lowercasing, a split that drops whitespace, and byte-level mapping.
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Character classes for that split. The handling of an irregular character may depend on adjacent characters.
_UNSEEN, _IRREGULAR, _LETTER, _DIGIT, _SIGN = range(5)
# Lookup table size: Unicode's Basic Multilingual Plane, with the last entry shared by all higher code points.
_CHARACTERS = 1 << 16
# Byte-to-character mapping for byte-level BPE. Space maps to itself so that it can delimit pre-tokens.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(
        256 + _INVISIBLE_BYTES.index(byte)
        if byte in _INVISIBLE_BYTES and byte != 0x20
        else byte
    )
    for byte in range(256)
)


class TokenSpans(NamedTuple):
    """A text's token ids, their character offsets, and its word boundaries, which no token crosses."""

    ids: list[int]
    offsets: list[tuple[int, int]]
    word_bounds: list[int]


class JsonTokenizer:
    """A tokenizer loaded from a ``tokenizers`` JSON file, with no added special tokens, truncation or padding."""

    def __init__(self, content: bytes) -> None:
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(content)
        special_tokens = [token["content"] for token in config["added_tokens"]]
        self.longest_special = max(map(len, special_tokens), default=0)
        self._word_by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_END_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_END_PRE_TOKENIZERS
            and all(
                re.fullmatch(r"<\S*", special_token) for special_token in special_tokens
            )
        )
        self._remembered: dict[str, bytes] = {}
        self._kinds = np.full(_CHARACTERS, _UNSEEN, np.uint8)
        self._lowered = np.zeros(_CHARACTERS, "<u4")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as unsigned 32-bit integers.

        If the config guarantees that whitespace only separates words, each distinct word is pre-tokenized
        once. Each distinct pre-token is encoded once and stored in a bounded cache for later calls.
        """
        if not self._word_by_word:
            return pa.array(
                [self._encode_one(text.as_py()) for text in texts], pa.binary()
            )
        words = split_words(texts)
        pretokens, is_irregular = self._split(words.vocabulary)
        return _concat_word_ids(
            words,
            _concat_word_ids(
                pretokens, self._encode_parts(pretokens.vocabulary, is_irregular)
            ),
        )

    def spans(self, text: str) -> TokenSpans:
        encoded = self._library.encode(text, add_special_tokens=False)
        return TokenSpans(
            encoded.ids,
            encoded.offsets,
            run_offsets(np.array(encoded.word_ids)).tolist(),
        )

    def _encode_one(self, text: str) -> bytes:
        return array(
            "I", self._library.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _split(self, words: pa.Array) -> tuple[Words, np.ndarray]:
        """Split words into normalized pre-tokens, and flag the distinct ones that are irregular words left unsplit."""
        joined = "".join(
            pc.binary_join_element_wise(words.cast(pa.string()), "", " ").to_numpy(
                zero_copy_only=False
            )
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        word_ends = np.flatnonzero(code_points == ord(" "))
        table_indices = np.minimum(code_points, _CHARACTERS - 1, dtype=np.int64)
        for index in np.unique(
            table_indices[self._kinds[table_indices] == _UNSEEN]
        ).tolist():
            self._kinds[index], self._lowered[index] = self._classify(chr(index))
        char_classes = self._kinds[table_indices]
        is_irregular = np.zeros(len(words), bool)
        char_classes[word_ends] = _UNSEEN
        is_irregular[
            np.searchsorted(word_ends, np.flatnonzero(char_classes == _IRREGULAR))
        ] = True
        in_irregular_word = is_irregular.repeat(np.diff(word_ends, prepend=-1))

        prev_class = char_classes[:-1]
        next_class = char_classes[1:]
        in_regular_word = (
            (prev_class != _UNSEEN) & (next_class != _UNSEEN) & ~in_irregular_word[1:]
        )
        split_points = (
            np.flatnonzero(
                in_regular_word & ((prev_class != next_class) | (next_class == _DIGIT))
            )
            + 1
        )
        delimited = np.insert(
            np.where(in_irregular_word, code_points, self._lowered[table_indices]),
            split_points,
            ord(" "),
        )
        pretokens = split_words(pa.array([delimited.tobytes().decode("utf-32-le")]))
        bounds = sizes_to_offsets(
            np.bincount(np.searchsorted(word_ends, split_points), minlength=len(words))
            + 1
        )
        is_unsplit = np.zeros(len(pretokens.vocabulary), bool)
        is_unsplit[pretokens.codes[bounds[:-1][is_irregular]]] = True
        return pretokens._replace(bounds=bounds), is_unsplit

    def _classify(self, character: str) -> tuple[int, int]:
        """Return a character's class and normalized code point, as determined by the underlying tokenizer.

        Combining marks and Hangul jamo may compose with the preceding character, ``'`` may start a contraction,
        and ``<`` may start a special token, so all of these are irregular.
        """
        normalized = self._library.normalizer.normalize_str(character)
        is_context_dependent = character in "'<" or "\u1100" <= character <= "\u11ff"
        if (
            is_context_dependent
            or len(normalized) != 1
            or unicodedata.category(character)[0] not in "LNPS"
        ):
            return _IRREGULAR, ord(character)
        n_pretokens = len(
            self._library.pre_tokenizer.pre_tokenize_str(f"a{normalized}{normalized}")
        )
        return (_LETTER, _SIGN, _DIGIT)[n_pretokens - 1], ord(normalized)

    def _encode_parts(self, pretokens: pa.Array, is_irregular: np.ndarray) -> pa.Array:
        if len(self._remembered) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached early, so evict the newest entries first.
            while len(self._remembered) > _WORD_CACHE_SIZE * 3 // 4:
                self._remembered.popitem()
        texts = pretokens.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._remembered.get, texts)), pa.binary())
        is_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        new_ids = np.empty(len(texts), object)
        new_ids[is_miss & is_irregular] = np.fromiter(
            map(self._encode_one, texts[is_miss & is_irregular]), object
        )
        new_ids[is_miss & ~is_irregular] = self._merge(
            texts[is_miss & ~is_irregular].tolist()
        )
        should_cache = is_miss & (
            pc.utf8_length(pretokens).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        self._remembered.update(zip(texts[should_cache], new_ids[should_cache]))
        return pc.replace_with_mask(
            cached_ids, is_miss, pa.array(new_ids[is_miss], pa.binary())
        )

    def _merge(self, pretokens: list[str]) -> np.ndarray:
        """Return the token ids of normalized pre-tokens by calling the underlying model directly."""
        ids, token_counts = [], []
        tokenize = self._library.model.tokenize
        for pretoken in codecs.charmap_decode(
            " ".join(pretokens).encode(), "strict", _BYTE_LEVEL_ALPHABET
        )[0].split():
            tokens = tokenize(pretoken)
            token_counts.append(len(tokens))
            for token in tokens:
                ids.append(token.id)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(token_counts) * ID_BYTES),
            pa.py_buffer(array("I", ids)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(pretokens), buffers
        ).to_numpy(zero_copy_only=False)


def _concat_word_ids(words: Words, ids_by_word: pa.Array) -> pa.Array:
    """Build each text's token ids by concatenating those of its words, given the ids of each distinct word."""
    return pc.binary_join(
        pa.ListArray.from_arrays(words.bounds, ids_by_word.take(words.codes)), b""
    )


class SentencePieceTokenizer:
    """A ``sentencepiece`` model whose pieces do not cross word boundaries, applied without BOS and EOS tokens."""

    def __init__(self, content: bytes) -> None:
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._library.id_to_piece(list(range(self._library.vocab_size())))
        self.longest_special = max(map(len, pieces))
        self._opens_word = np.array([piece.startswith("▁") for piece in pieces])
        self._is_space = np.array([not piece.strip("▁") for piece in pieces])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as unsigned 32-bit integers."""
        return pa.array(
            [
                array("I", self._library.encode(text.as_py())).tobytes()
                for text in texts
            ],
            pa.binary(),
        )

    def spans(self, text: str) -> TokenSpans:
        encoded = self._library.encode(text, return_type="offset_mapping")
        ids = encoded["ids"]
        word_starts = (
            np.flatnonzero(self._opens_word[ids[1:]] & ~self._is_space[ids[:-1]]) + 1
        )
        return TokenSpans(ids, encoded["offsets"], [0, *word_starts.tolist(), len(ids)])


Tokenizer = JsonTokenizer | SentencePieceTokenizer


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], Tokenizer]:
    """Broadcast a ``.json`` or ``.model`` tokenizer file and return a getter for the current worker's tokenizer."""
    tokenizer_classes = {"json": JsonTokenizer, "model": SentencePieceTokenizer}
    suffix = path.rpartition(".")[2]
    if suffix not in tokenizer_classes:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    return broadcast_per_worker(
        spark, tokenizer_classes[suffix], map_file(path).to_pybytes()
    )
