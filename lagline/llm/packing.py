"""Pack tokenized documents into sequences of a fixed capacity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    spark_partition_id,
    struct,
)

from lagline.llm.frames import text_or_empty
from lagline.llm.packing_plan import MAX_CAPACITY, plan_packing
from lagline.llm.tasks import (
    ddl_to_arrow_schema,
    sizes_to_offsets,
    slice_by_bytes,
    concat_ranges,
)
from lagline.llm.tokenizing import ID_BYTES, broadcast_tokenizer
from lagline.operators.joins import BROADCAST_BYTES, materialize_with_size
from lagline.session import materialize, create_small_df

_SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, per_sequence bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and bin-pack the results into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. Returns one row per
    piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``sequence_id``,
    ``offset`` (token offset in the sequence, contiguous from 0) and ``ids`` (little-endian unsigned 32-bit
    integers). Other input columns are not read.

    The packing is planned from the length histogram, which has ``capacity`` entries, so the plan's size is also
    bounded. Each piece is assigned a slot by its rank among pieces of the same length. Ranks are computed within
    each partition, so pieces of a frequent length are never shuffled to a single task.

    A null or empty text yields only the end token. Every row is packed, including duplicates and rows with a null
    id. Pieces of equal length are assigned slots in input order. Empty input yields no pieces.
    """
    if not 0 < capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {MAX_CAPACITY}")
    texts = docs.select(
        col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    pieces = materialize(
        _split_into_pieces(texts, tokenizer_path, capacity, end_id).withColumn(
            "task", spark_partition_id()
        )
    )

    partition_counts = pieces.groupBy("length", "task").count()
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    partition_counts, size_bytes = materialize_with_size(
        partition_counts.withColumn("earlier", running_total - col("count"))
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in partition_counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    slots = create_small_df(docs.sparkSession, plan_packing(histogram), _SLOTS_SCHEMA)

    ranked = pieces.join(
        (
            broadcast(partition_counts)
            if size_bytes <= BROADCAST_BYTES
            else partition_counts
        ),
        ["length", "task"],
    )
    ranked = ranked.withColumn("rank", col("earlier") + col("rank"))
    assigned = ranked.join(broadcast(slots), "length").where(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * length AS offset",
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with unpadded ``ids`` and each piece's document id and offset."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .select(
            "sequence_id",
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def _split_into_pieces(
    texts: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize and split each text into pieces, each with its ``rank`` among same-length pieces in its partition."""
    get_tokenizer = broadcast_tokenizer(texts.sparkSession, tokenizer_path)
    ddl = f"doc_id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, rank bigint, ids binary"
    schema = ddl_to_arrow_schema(ddl)
    end_token = end_id.to_bytes(ID_BYTES, "little")

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_rank = np.zeros(capacity + 1, np.int64)
        for docs in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            encoded = pc.binary_join_element_wise(
                get_tokenizer().encode(docs["text"]), end_token, b""
            )
            token_counts = pc.binary_length(encoded).to_numpy() // ID_BYTES
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            ranks = np.empty_like(lengths)
            for i, length in enumerate(lengths.tolist()):
                ranks[i] = next_rank[length]
                next_rank[length] += 1
            offsets = pa.py_buffer(
                sizes_to_offsets(lengths * ID_BYTES).astype(np.int32)
            )
            ids = pa.Array.from_buffers(
                pa.binary(), len(lengths), [None, offsets, encoded.buffers()[2]]
            )
            columns = [
                docs["doc_id"].take(doc_indices),
                piece_indices.astype(np.int32),
                piece_indices * capacity,
                lengths,
                ranks,
                ids,
            ]
            yield pa.record_batch(columns, schema)

    return texts.mapInArrow(split_partition, ddl)
