"""Helpers for code that runs inside Spark tasks: batching, vectorized word splitting, hashing and file I/O."""

from __future__ import annotations

import gc
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

BATCH_BYTES = 4 << 20
_ROWS_PER_BATCH = 10_000
# Number of elements per block, small enough to stay in the CPU cache between operations.
_CACHE_BLOCK_SIZE = 1 << 14
_LONG_WORD_BYTES = 128
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace: space and the control characters from tab to carriage return."""
    word_lists = pc.ascii_split_whitespace(texts)
    flat_words = word_lists.flatten()
    is_nonempty = pc.not_equal(flat_words, "")
    offsets = word_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(~is_nonempty.to_numpy(zero_copy_only=False))
    encoded = flat_words.filter(is_nonempty).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges with the given sizes, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned integers in ascending order and return the sorted values and their original indices.

    A direct sort is several times faster than an argsort, so each index is packed into the low bits of its
    sort key. The few values that differ only in the overwritten bits are re-sorted afterwards.
    """
    if not len(values):
        return values, np.empty(0, np.int64)
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    keys = np.subtract(values, values.min(), dtype=np.uint64)
    keys <<= np.uint64(64 - max(int(keys.max()).bit_length(), 1))
    keys &= ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    order = np.bitwise_and(keys, index_mask, keys).view(np.int64)
    values = values.take(order)
    if (values[1:] < values[:-1]).any():
        unsorted_indices = np.flatnonzero(
            np.maximum.accumulate(values) != np.minimum.accumulate(values[::-1])[::-1]
        )
        sorted_indices = unsorted_indices[
            np.argsort(values[unsorted_indices], kind="stable")
        ]
        values[unsorted_indices], order[unsorted_indices] = (
            values[sorted_indices],
            order[sorted_indices],
        )
    return values, order


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of an unsigned integer array, and each element's index into them."""
    values, order = sort_with_indices(values)
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], is_run_start[1:])
    uniques = values.compress(is_run_start)
    codes = np.empty_like(order)
    is_run_start[:1] = False
    codes[order] = np.cumsum(is_run_start)
    return uniques, codes


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices that group non-null texts into batches of at most ``batch_bytes`` bytes plus one text."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (
        slice(start, stop)
        for start, stop in pairwise(run_offsets(starts // batch_bytes).tolist())
    )


def release_memory() -> None:
    """Return unused memory to the OS, so a reused worker does not hold NumPy's and Arrow's peak usage at once."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def hash_vocabulary(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, followed by the hash of the empty string, which is never a word."""
    word_bytes = chain(
        words.cast(pa.large_binary()).to_numpy(zero_copy_only=False), [b""]
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words) + 1
    )


def hash_words_in_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, as defined by :func:`split_words`, and each text's offsets into the hashes.

    Words are read directly from the buffer, eight bytes at a time. Only very long words become Python objects.
    """
    padded = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" " * 8, texts.type)
    )
    text_offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, text_offsets[-1])
    is_word_byte = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    starts, ends = np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)

    hashes = hash_columns([(ends - starts).view(np.uint64)], len(starts))
    pending = np.arange(len(starts))
    positions = starts
    bytes_left = ends - starts
    for _ in range(_LONG_WORD_BYTES // 8):
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS.take(bytes_left, mode="clip")
        hashes[pending] = hash_columns([hashes.take(pending) + chunks], len(pending))
        unfinished = np.flatnonzero(bytes_left > 8)
        pending = pending.take(unfinished)
        positions = positions[unfinished] + 8
        bytes_left = bytes_left.take(unfinished) - 8
    for word_index in pending.tolist():
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    return hashes, np.searchsorted(starts, text_offsets)


def hash_columns(columns: Iterable[np.ndarray], n_rows: int) -> np.ndarray:
    """Hash each row of unsigned integer columns to 64 bits, applying the SplitMix64 finalizer after each column."""
    hashes = np.full(n_rows, 0x9E3779B97F4A7C15, np.uint64)
    for column in columns:
        for start in range(0, n_rows, _CACHE_BLOCK_SIZE):
            block = hashes[start : start + _CACHE_BLOCK_SIZE]
            block += column[start : start + _CACHE_BLOCK_SIZE]
            for shift, multiplier in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
            ):
                block ^= block >> np.uint64(shift)
                block *= np.uint64(multiplier)
            block ^= block >> np.uint64(31)
    return hashes


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Call this on the driver, since parsing needs the Spark session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as Python tuples, converting a small slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group Python tuples into Arrow record batches bounded by row count and byte size."""
    rows = iter(rows)
    while True:
        batch_rows, batch_bytes = [], 0
        for row in rows:
            batch_rows.append(row)
            batch_bytes += sum(
                len(value) for value in row if isinstance(value, (bytes, str))
            )
            if batch_bytes >= BATCH_BYTES or len(batch_rows) == _ROWS_PER_BATCH:
                break
        if not batch_rows:
            return
        yield pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(zip(*batch_rows), schema)
            ],
            schema,
        )


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast plain, fixed-size ``args`` and return a getter that caches ``factory(*args)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            # Reference cycles keep objects built by earlier jobs alive, so free them before building a new one.
            gc.collect()
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or local path to a filesystem and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically through a temporary file, so that failed or repeated task attempts are safe."""
    filesystem, final_path = resolve_filesystem(path)
    directory, _, filename = final_path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, final_path)


def map_file(path: str) -> pa.Buffer:
    """Return a file's bytes, memory-mapped if it is on a local or mounted filesystem and otherwise read in full."""
    filesystem, fs_path = resolve_filesystem(path)
    with (
        pa.memory_map(fs_path)
        if filesystem.type_name == "local"
        else filesystem.open_input_file(fs_path)
    ) as stream:
        return stream.read_buffer()
