"""A multi-index Hamming join on signatures of 8-bit symbols (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    shiftleft,
    when,
    xxhash64,
)

from lagline.llm.components import connected_components, link_within_groups
from lagline.llm.frames import sample_frequent_keys
from lagline.session import materialize, resolve_output_dir
from lagline.sources.tables import write_table

SYMBOL_BITS = 8
CHUNK_SYMBOLS = 6
_CHUNK_BITS = SYMBOL_BITS * CHUNK_SYMBOLS


@dataclass(frozen=True)
class HammingIndex:
    """Configuration for splitting and searching signatures.

    Attributes:
        chunks: Number of chunks per signature. Each is an integer with ``CHUNK_SYMBOLS`` symbols in its low bits.
        errors: Maximum number of symbols in which two chunks can differ and still share a bucket.
    """

    chunks: int
    errors: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.errors < CHUNK_SYMBOLS:
            raise ValueError(f"errors must be from 0 to {CHUNK_SYMBOLS - 1}")
        if (
            not 0
            < self.chunks * comb(CHUNK_SYMBOLS, self.errors)
            <= 1 << (64 - _CHUNK_BITS)
        ):
            raise ValueError(
                "there must be a chunk, and few enough tables to number them within a 64-bit key"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * CHUNK_SYMBOLS

    @property
    def radius(self) -> int:
        """The largest distance at which the pigeonhole principle guarantees a chunk with at most ``errors`` mismatches."""
        return self.chunks * (self.errors + 1) - 1

    def masks(self) -> list[int]:
        """Return one bitmask per combination of mismatched positions in a chunk, selecting all other symbols."""
        symbol_mask = (1 << SYMBOL_BITS) - 1
        position_sets = combinations(range(CHUNK_SYMBOLS), CHUNK_SYMBOLS - self.errors)
        return [
            sum(symbol_mask << (SYMBOL_BITS * position) for position in positions)
            for positions in position_sets
        ]


def cluster_by_hamming_distance(
    signatures: DataFrame, index: HammingIndex, block_size: int = 1024
) -> DataFrame:
    """Cluster ``(item, signature)`` rows so that all pairs within ``index.radius`` share a ``component``.

    Each signature is assigned to one bucket per chunk and mask, keyed by the chunk's remaining symbols. Two
    signatures within the radius are guaranteed to share a bucket, where their full Hamming distance is checked.
    Bucket size is not capped; buckets with more than ``block_size`` items are split across tasks. Items with no
    match are omitted. ``signatures`` is scanned several times.
    """
    radius = index.radius

    def build_radius_predicate(
        payloads: list[list[int]],
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        symbols = np.array(payloads, np.int64).view(np.uint8)
        return (
            lambda query, candidates: (symbols[candidates] != symbols[query]).sum(
                axis=1
            )
            <= radius
        )

    members = _find_candidate_buckets(_explode_buckets(signatures, index)).join(
        signatures, "item"
    )
    members = members.selectExpr(
        "group",
        "item",
        "1 AS weight",
        "signature AS payload",
        "item = group AS is_anchor",
    )
    members = write_table(
        members, resolve_output_dir(signatures.sparkSession, None, "hamming"), "members"
    )
    return connected_components(
        link_within_groups(members, build_radius_predicate, block_size)
    )


def _explode_buckets(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return one row per ``item`` and ``bucket``. A bucket key is a masked chunk with the table id in its high bits."""
    masks = index.masks()
    chunks = signatures.select(
        "item", posexplode("signature").alias("chunk", "symbols")
    )
    probes = chunks.select(
        "*", posexplode(lit(masks).cast("array<bigint>")).alias("choice", "mask")
    )
    table_prefix = shiftleft(
        (col("chunk") * len(masks) + col("choice")).cast("bigint"), _CHUNK_BITS
    )
    return probes.select(
        "item",
        table_prefix.bitwiseOR(col("symbols").bitwiseAND(col("mask"))).alias("bucket"),
    )


def _find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return the items of all multi-item buckets, with a representative item of each bucket as ``group``.

    Similar signatures share most of their buckets. Buckets with the same representative are merged, so their
    signatures are compared only once. Entries of hot buckets get their representative from a broadcast join and
    are spread across partitions to avoid skew.
    """
    hot_buckets = materialize(
        sample_frequent_keys(
            entries, "bucket", xxhash64("item"), F.min("item").alias("group")
        )
    )
    entries = entries.join(broadcast(hot_buckets), "bucket", "left")
    entries = entries.withColumn(
        "bucket", expr("if(group IS NULL, bucket, xxhash64(item))")
    )
    bucket_window = Window.partitionBy("bucket")
    representative = when(
        count("*").over(bucket_window) > 1, F.min("item").over(bucket_window)
    )
    return (
        entries.select(coalesce("group", representative).alias("group"), "item")
        .where("group IS NOT NULL")
        .distinct()
    )
