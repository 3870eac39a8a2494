"""Counts of integer tuples, aggregated with a shuffle, stored as sorted hash arrays and memory-mapped for lookups.

A table is a sorted array of 64-bit hashes with associated count columns, partitioned into shards of equal hash
range. Each task pre-aggregates its tuples and sends one compressed run to each shard, so a shard's size depends
on the number of distinct tuples rather than their frequency.

Adjacent hashes in a sorted array share a prefix, so a shard stores each prefix once per hash bucket, in a
directory. Counts are dictionary-encoded: each distinct row of counts is stored once and referenced by index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lagline.llm.tasks import (
    ddl_to_arrow_schema,
    sizes_to_offsets,
    factorize,
    hash_columns,
    resolve_filesystem,
    map_file,
    publishing,
    release_memory,
    run_offsets,
    sort_with_indices,
)
from lagline.session import get_task_count

# Each row is either a run for a shard, or the summary of a written shard of the table at index ``summary_of``.
RUNS_SCHEMA = "summary_of int, shard int, content binary"
# Target upper bound on the average number of hashes per bucket.
_HASHES_PER_BUCKET = 16
# Well below the per-process limit on memory mappings.
_MAX_MAPPED_SHARDS = 16_384
# Runs have a skewed byte distribution but few repeated sequences, so spend little effort on match finding.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "hash_log": 8,
    "min_match": 7,
}

# Maps a shard's distinct tuples and counts to the tuples and counts they contribute to the next table.
Derivation = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class _Shard(NamedTuple):
    """The parsed sections of a shard file."""

    low_bits: int
    first_bucket: int
    rows: np.ndarray
    tails: np.ndarray
    directory: np.ndarray
    ranks: np.ndarray
    codes: np.ndarray


# Memory-mapped shards that a task reuses across lookups, keyed by path.
ShardCache = dict[str, _Shard]


@dataclass(frozen=True)
class HashArray:
    """A persisted count table. Tuples and counts are unsigned matrices with one matrix row per table column.

    Attributes:
        folder: Directory containing one file per shard.
        width: Number of elements in a tuple.
        columns: Number of counts per tuple.
        tail_bytes: Number of hash bytes stored after the bucket prefix. With 8, the full hash is preserved. With
            4, about one lookup in 250 million collides and returns another tuple's counts.
        ranked: Whether frequent tuples get small IDs. Otherwise a tuple's ID is its position.
        sizes: Number of tuples in each shard.
        total: Sum of the first count column.
        rarest: Number of tuples whose first count is 1, 2, 3 and 4, respectively.
    """

    folder: str
    width: int
    columns: int
    tail_bytes: int = 8
    ranked: bool = False
    sizes: Sequence[int] = ()
    total: int = 0
    rarest: Sequence[int] = ()

    def lookup(
        self, tuples: np.ndarray, cache: ShardCache | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each tuple's unique ID and counts, or -1 and zeros if the tuple is not in the table.

        Hashes are searched in ascending order, so shards are read sequentially, one at a time. Shards on a
        locally mounted filesystem stay memory-mapped in ``cache`` and use none of the task's private memory.
        """
        query_hashes, inverse = factorize(hash_columns(tuples, tuples.shape[1]))
        ids = np.full(len(query_hashes), -1)
        counts = np.zeros((len(query_hashes), self.columns), np.int64)
        shard_offsets = sizes_to_offsets(self.sizes)
        n_shards = len(self.sizes)
        for shard_id, shard, hits, positions in self._matches(query_hashes, cache):
            local_ids = (
                shard.ranks.take(positions).astype(np.int64)
                if self.ranked
                else positions
            )
            ids[hits] = (
                local_ids * n_shards + shard_id
                if self.ranked
                else shard_offsets[shard_id] + local_ids
            )
            counts[hits] = shard.rows.take(shard.codes.take(positions), axis=0)
        return ids.take(inverse), counts.take(inverse, axis=0).T

    def lookup_rows(
        self, tuples: np.ndarray, cache: ShardCache | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the counts of :meth:`lookup` dictionary-encoded: a count matrix and each tuple's index into it."""
        query_hashes, order = sort_with_indices(hash_columns(tuples, tuples.shape[1]))
        rows = [np.zeros((1, self.columns), np.int64)]
        row_ids = np.zeros(len(query_hashes), np.int32)
        n_rows = 1
        for _, shard, hits, positions in self._matches(query_hashes, cache):
            codes = shard.codes.take(positions).astype(np.intp)
            is_used = np.zeros(len(shard.rows), bool)
            is_used[codes] = True
            row_ids[order.take(hits)] = (
                np.cumsum(is_used, dtype=np.int32) + (n_rows - 1)
            ).take(codes)
            rows.append(shard.rows.compress(is_used, axis=0))
            n_rows += len(rows[-1])
        return np.concatenate(rows).T.copy(), row_ids.astype(np.intp)

    def write_shard(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Atomically write a shard file from sorted, distinct hashes and their counts."""
        mean_gap = int(hashes[-1] - hashes[0]) // len(hashes)
        low_bits = min(max((mean_gap * _HASHES_PER_BUCKET).bit_length() - 1, 32), 63)
        buckets, tails = self._split(hashes, low_bits)
        directory = sizes_to_offsets(np.bincount(buckets - buckets[0])).astype("<u4")
        row_hashes, codes = factorize(hash_columns(counts, len(hashes)))
        row_indices = np.empty(len(row_hashes), np.int64)
        row_indices[codes] = np.arange(len(codes))
        header = np.array(
            [low_bits, buckets[0], len(directory), len(row_hashes)], "<i8"
        )
        rows = counts[:, row_indices].T.astype("<i8")
        codes = codes.astype(np.min_scalar_type(len(row_hashes)))
        ranks = np.empty(len(hashes) if self.ranked else 0, "<u4")
        if self.ranked:
            ranks[np.argsort(counts[0], kind="stable")[::-1]] = np.arange(len(hashes))
        with publishing(f"{self.folder}/{shard}") as stream:
            for section in (header, rows, tails, directory, ranks, codes):
                stream.write(section.tobytes())

    def _matches(
        self, query_hashes: np.ndarray, cache: ShardCache | None
    ) -> Iterator[tuple]:
        """Yield ``(shard ID, shard, matching query indices, positions in the shard)`` for sorted query hashes."""
        for shard_id, start, stop in _iter_shard_ranges(query_hashes, len(self.sizes)):
            if self.sizes[shard_id]:
                shard = self._open(shard_id, {} if cache is None else cache)
                hits, positions = self._search(shard, query_hashes[start:stop])
                yield shard_id, shard, start + hits, positions

    def _open(self, shard_id: int, cache: ShardCache) -> _Shard:
        path = f"{self.folder}/{shard_id}"
        size = self.sizes[shard_id]
        if path in cache:
            return cache[path]
        reader = pa.BufferReader(map_file(path))

        def read(dtype: str | np.dtype, length: int) -> np.ndarray:
            return np.frombuffer(
                reader.read_buffer(np.dtype(dtype).itemsize * length), dtype
            )

        low_bits, first_bucket, n_offsets, n_rows = read("<i8", 4).tolist()
        rows = read("<i8", n_rows * self.columns).reshape(n_rows, -1)
        tails = read(f"<u{self.tail_bytes}", size)
        directory = read("<u4", n_offsets)
        ranks = read("<u4", size if self.ranked else 0)
        shard = _Shard(
            low_bits,
            first_bucket,
            rows,
            tails,
            directory,
            ranks,
            read(np.min_scalar_type(n_rows), size),
        )
        if (
            len(cache) < _MAX_MAPPED_SHARDS
            and resolve_filesystem(path)[0].type_name == "local"
        ):
            cache[path] = shard
        return shard

    def _search(
        self, shard: _Shard, query_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        buckets, query_tails = self._split(query_hashes, shard.low_bits)
        buckets -= shard.first_bucket
        positions, ends = (
            shard.directory.take(buckets + offset, mode="clip").astype(np.int64)
            for offset in (0, 1)
        )
        # Vectorised binary search over all buckets, halving the step on each iteration.
        for bit in reversed(range(int((ends - positions).max()).bit_length())):
            probes = positions + ((1 << bit) - 1)
            is_below = (probes < ends) & (
                shard.tails.take(probes, mode="clip") < query_tails
            )
            positions += is_below.astype(np.int64) << bit
        hits = np.flatnonzero(
            (positions < ends)
            & (shard.tails.take(positions, mode="clip") == query_tails)
        )
        return hits, positions.take(hits)

    def _split(
        self, hashes: np.ndarray, low_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each hash into its bucket and its tail, the leading bytes of its lowest ``low_bits`` bits."""
        tails = (
            hashes << np.uint64(64 - low_bits) >> np.uint64(64 - 8 * self.tail_bytes)
        )
        return (hashes >> np.uint64(low_bits)).view(np.int64), tails.astype(
            f"<u{self.tail_bytes}"
        )


def build_shard_runs(
    tuples: np.ndarray, counts: np.ndarray, n_shards: int
) -> Iterator[tuple]:
    """Sum the counts by tuple and yield one ``RUNS_SCHEMA`` row for each shard that receives data."""
    hashes, tuples, counts = _sum_counts_by_hash(tuples, counts)
    compressor = zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    )
    for shard, start, stop in _iter_shard_ranges(hashes, n_shards):
        # Small integers compress well once sorted, delta-encoded and split into one block per byte plane.
        order = start + sort_with_indices(tuples[0, start:stop])[1]
        run = np.concatenate((tuples.take(order, axis=1), counts.take(order, axis=1)))
        tuple_bytes = np.min_scalar_type(run[: len(tuples)].max()).itemsize
        run[0, 1:] = np.diff(run[0])
        widths = [
            (max_value.bit_length() + 7) // 8 for max_value in run.max(axis=1).tolist()
        ]
        frame = compressor.compressobj(sum(widths) * (stop - start))
        blocks = [bytes([*widths, tuple_bytes])]
        for plane in _byte_planes(run, widths):
            blocks += frame.compress(plane.tobytes()), frame.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        yield None, shard, b"".join([*blocks, frame.flush()])


def write_hash_arrays(
    runs_df: DataFrame,
    tables: Sequence[HashArray],
    n_shards: int,
    derive: Derivation | None = None,
) -> list[HashArray]:
    """Populate empty ``tables``: the first from ``runs_df``, the rest by applying ``derive`` to the previous table.

    Returns the tables with their sizes and statistics. Each table requires one shuffle. A shard file depends only
    on its tuples and is written atomically, so tasks can safely fail or be retried.
    """
    for table_id, table in enumerate(tables):
        runs_df = _merged(
            runs_df,
            table_id,
            table,
            n_shards,
            derive if table_id + 1 < len(tables) else None,
        )
    summaries = np.zeros((len(tables), n_shards, 6), np.int64)
    written_tables = []
    for row in runs_df.collect():
        summaries[row.summary_of, row.shard] = np.frombuffer(row.content, np.int64)
    for table, summary in zip(tables, summaries):
        total, *counts_of_counts = summary[:, 1:].sum(axis=0).tolist()
        written_tables.append(
            replace(
                table,
                sizes=summary[:, 0].tolist(),
                total=total,
                rarest=counts_of_counts,
            )
        )
    return written_tables


def _merged(
    runs_df: DataFrame,
    table_id: int,
    table: HashArray,
    n_shards: int,
    derive: Derivation | None,
) -> DataFrame:
    """Merge and write each shard's runs. Returns all summaries so far and the runs for the next table."""
    schema = ddl_to_arrow_schema(RUNS_SCHEMA)

    def merge_shard(group: pa.Table) -> pa.Table:
        release_memory()
        shard = group["shard"][0].as_py()
        is_run = group["summary_of"].is_null()
        if not (serialized_runs := group["content"].filter(is_run).to_pylist()):
            return group
        hashes, tuples, counts = _sum_counts_by_hash(
            *_deserialize_runs(serialized_runs, table.width, table.columns)
        )
        table.write_shard(shard, hashes, counts)
        summary = np.array(
            [
                len(hashes),
                counts[0].sum(),
                *((counts[0] == n).sum() for n in (1, 2, 3, 4)),
            ],
            np.int64,
        )
        del serialized_runs, hashes
        release_memory()
        rows = [
            (table_id, shard, summary.tobytes()),
            *(build_shard_runs(*derive(tuples, counts), n_shards) if derive else ()),
        ]
        return pa.concat_tables(
            [group.drop_null(), pa.table(list(map(list, zip(*rows))), schema)]
        )

    partitioned_df = runs_df.repartition(
        max(n_shards, get_task_count(runs_df.sparkSession)), "shard"
    )
    return partitioned_df.groupBy("shard").applyInArrow(merge_shard, RUNS_SCHEMA)


def _deserialize_runs(
    runs: list[bytes], width: int, columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode runs into concatenated tuples and counts, each using the narrowest dtype that fits."""
    n_cols = width + columns
    offsets = sizes_to_offsets(
        [
            zstandard.frame_content_size(run[n_cols + 1 :]) // sum(run[:n_cols])
            for run in runs
        ]
    )
    tuple_dtype = f"u{max(run[n_cols] for run in runs)}"
    count_dtype = np.min_scalar_type(
        256 ** max(max(run[width:n_cols]) for run in runs) - 1
    )
    tuples = np.zeros((width, offsets[-1]), tuple_dtype)
    counts = np.zeros((columns, offsets[-1]), count_dtype)
    for run, (start, stop) in zip(runs, pairwise(offsets)):
        decoded = np.frombuffer(
            zstandard.decompress(run[n_cols + 1 :]), np.uint8
        ).reshape(-1, stop - start)
        for plane, data in zip(
            _byte_planes(
                [*tuples[:, start:stop], *counts[:, start:stop]], run[:n_cols]
            ),
            decoded,
        ):
            plane[:] = data
        np.cumsum(tuples[0, start:stop], dtype=tuple_dtype, out=tuples[0, start:stop])
    return tuples, counts


def _byte_planes(
    columns: Sequence[np.ndarray], widths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield views of each column's byte planes, least significant first, up to the column's byte width."""
    for column, width in zip(columns, widths):
        yield from column.view(np.uint8).reshape(len(column), -1).T[:width]


def _sum_counts_by_hash(
    tuples: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes with their tuples and summed counts."""
    hashes, order = sort_with_indices(hash_columns(tuples, counts.shape[1]))
    is_duplicate = np.zeros(len(hashes), bool)
    np.equal(hashes[1:], hashes[:-1], is_duplicate[1:])
    first_idx = np.flatnonzero(~is_duplicate)
    duplicate_idx = np.flatnonzero(is_duplicate)
    hashes = hashes.take(first_idx)
    group_ids = duplicate_idx - np.arange(1, len(duplicate_idx) + 1)
    first_idx = order.take(first_idx)
    duplicate_idx = order.take(duplicate_idx)
    del order
    sums = []
    for column in counts:
        totals = column.take(first_idx).astype(
            np.min_scalar_type(min(int(column.max()) * len(column), 2**64 - 1))
        )
        np.add.at(totals, group_ids, column.take(duplicate_idx).astype(totals.dtype))
        sums.append(totals.astype(np.min_scalar_type(totals.max())))
    return hashes, tuples.take(first_idx, axis=1), np.stack(sums)


def _iter_shard_ranges(
    hashes: np.ndarray, n_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(shard, start, stop)`` for each shard that covers a non-empty slice of the sorted ``hashes``."""
    lower_bounds = np.array(
        [-(-(shard << 32) // n_shards) << 32 for shard in range(n_shards)], np.uint64
    )
    ranges = pairwise([*np.searchsorted(hashes, lower_bounds).tolist(), len(hashes)])
    return (
        (shard, start, stop)
        for shard, (start, stop) in enumerate(ranges)
        if start < stop
    )
