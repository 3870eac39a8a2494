"""Write WARC archives with duplicate payloads as revisit records, and read them with segments reassembled."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    length,
    sha1,
    struct,
    unhex,
    when,
)

from lagline.llm.frames import salt, text_or_empty, with_group_aggregates
from lagline.llm.tasks import (
    ddl_to_arrow_schema,
    rows_to_batches,
    resolve_filesystem,
    publishing,
    batches_to_rows,
)
from lagline.llm.warc_format import (
    format_record,
    parse_http_payload,
    build_http_response,
    parse_records,
)
from lagline.operators.joins import BROADCAST_BYTES, materialize_with_size
from lagline.session import materialize, create_small_df
from lagline.sources.files import list_dir

RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, "
    "payload binary, payload_bytes bigint, payload_digest string, error string"
)

_ARCHIVES_SCHEMA = "path string, n_pages bigint, stored_bytes bigint"
_SEGMENTS_SCHEMA = "origin string, number string, total string, fields array<array<string>>, block binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    revisit_bytes: int = 1000,
    segment_bytes: int = 32_768,
    chunk_bytes: int = 8192,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to a new ``output_dir``, one ``.warc.gz`` file per task, and return the file list.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits. Payloads over ``chunk_bytes`` use chunked transfer encoding, and records
    over ``segment_bytes`` are split into continuation records, so long pages are never truncated. Each file is
    named after its partition id and written atomically, so tasks are safe to retry.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and characters that are invalid in a
    URI are percent-encoded. Rows that tie for the largest id are all responses, and null ids sort lowest. An
    empty input writes no files. Other columns are not read.
    """
    if min(segment_bytes, chunk_bytes) < 1:
        raise ValueError("segment_bytes and chunk_bytes must be positive")
    if list_dir(pages.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    payload = text_or_empty(html_column).cast("binary")
    df = pages.select(
        col(id_column).alias("id"),
        col(url_column).alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumns({"digest": unhex(sha1("payload")), "salt": salt(df, "id")})
    digest_groups = df.where(length("payload") >= revisit_bytes).groupBy("digest")
    original_page = F.max(struct("id", "url")).alias("top")
    digest_groups = digest_groups.agg(
        count("*").alias("n"), original_page, collect_set("salt").alias("salts")
    )
    originals, size_bytes = materialize_with_size(
        digest_groups.where("n > 1").select(
            "digest", explode("salts").alias("salt"), "top"
        )
    )
    df = df.join(
        broadcast(originals) if size_bytes <= BROADCAST_BYTES else originals,
        ["digest", "salt"],
        "left",
    )
    is_revisit = expr("top IS NOT NULL AND NOT top.id <=> id").alias("is_revisit")
    df = df.select(
        "id",
        "url",
        "payload",
        "digest",
        is_revisit,
        col("top.url").alias("original_url"),
    )
    schema = ddl_to_arrow_schema(_ARCHIVES_SCHEMA)
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = batches_to_rows(batches)
        if head := list(islice(rows, 1)):
            path = f"{output_dir}/part-{TaskContext.get().partitionId():05d}.warc.gz"
            with publishing(path) as stream:
                for n_pages, page in enumerate(chain(head, rows), 1):
                    for record in _segment_record(
                        *_build_page_record(*page, warc_date, chunk_bytes),
                        segment_bytes,
                    ):
                        stream.write(
                            zlib.compress(record, 1, wbits=zlib.MAX_WBITS | 16)
                        )
                stored_bytes = stream.tell()
            yield from rows_to_batches([(path, n_pages, stored_bytes)], schema)

    return materialize(df.mapInArrow(write_partition, _ARCHIVES_SCHEMA))


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read responses and revisits from a directory of ``.warc`` and ``.warc.gz`` files as ``RECORDS_SCHEMA`` rows.

    A record's segments may be spread across files in any order. They are grouped by origin id, sorted by segment
    number and deduplicated, and their numbering and total length are validated. Chunked transfer encoding is then
    decoded, and the SHA-1 digest is verified if present. Only segments are shuffled: the files are scanned once
    for segments and once for unsegmented records.

    A revisit has a digest but no payload. An invalid record has an ``error`` and no payload. The remainder of a
    corrupt file is reported as a single row with only ``error`` set. An empty directory returns no rows.
    """
    if not list_dir(spark, input_dir):
        return create_small_df(spark, [], RECORDS_SCHEMA)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    )
    files = reader.load(input_dir).select("path")
    records_schema = ddl_to_arrow_schema(RECORDS_SCHEMA)
    segments_schema = ddl_to_arrow_schema(_SEGMENTS_SCHEMA)

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for fields, block, error in _scan_records(batches):
            if "warc-segment-number" not in fields:
                yield from _decode_record(fields, block, error)
            elif not _get_origin_id(fields):
                yield from _decode_record(fields, block, "a segment names no record")

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for fields, block, _ in _scan_records(batches):
            if "warc-segment-number" in fields and (
                origin_id := _get_origin_id(fields)
            ):
                origin_fields = (
                    [] if fields.get("warc-segment-origin-id") else list(fields.items())
                )
                yield origin_id, fields["warc-segment-number"], fields.get(
                    "warc-segment-total-length"
                ), origin_fields, block

    def decode_reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for origin_id, fields, blocks, error in batches_to_rows(batches):
            yield from _decode_record(
                {"warc-record-id": origin_id, **dict(fields)}, b"".join(blocks), error
            )

    reassembled = _reassemble_segments(
        files.mapInArrow(
            lambda batches: rows_to_batches(read_segments(batches), segments_schema),
            _SEGMENTS_SCHEMA,
        )
    )
    reassembled = reassembled.mapInArrow(
        lambda batches: rows_to_batches(decode_reassembled(batches), records_schema),
        RECORDS_SCHEMA,
    )
    return files.mapInArrow(
        lambda batches: rows_to_batches(read_unsegmented(batches), records_schema),
        RECORDS_SCHEMA,
    ).union(reassembled)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build an index of records without payloads, filling in each revisit's payload size from its original response.

    ``refers_to`` is the largest page id among the valid responses with the revisit's digest. It is null for
    other record types, and for a revisit whose response is not in ``records``.
    """
    index = materialize(
        records.drop("payload").withColumn("key", text_or_empty("payload_digest"))
    )
    valid_response = when(
        col("payload_bytes").isNotNull(), struct("page_id", "payload_bytes")
    )
    index = with_group_aggregates(
        index, "key", "record_id", original=F.max(valid_response)
    )
    original = when(col("record_type") == "revisit", col("original"))
    payload_bytes = coalesce("payload_bytes", original["payload_bytes"])
    return index.withColumns(
        {"payload_bytes": payload_bytes, "refers_to": original["page_id"]}
    ).drop("key", "original")


def _to_target_uri(url: str | None) -> str:
    return quote(url, string.punctuation) if url else "about:blank"


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    is_revisit: bool,
    original_url: str | None,
    warc_date: str,
    chunk_bytes: int,
) -> tuple[dict[str, object], bytes]:
    http_headers, http_body = build_http_response(payload, chunk_bytes)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _to_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if not is_revisit:
        return fields, http_headers + http_body
    refers_to_fields = {
        "WARC-Refers-To-Target-URI": _to_target_uri(original_url),
        "WARC-Refers-To-Date": warc_date,
    }
    return fields | {"WARC-Profile": _REVISIT_PROFILE} | refers_to_fields, http_headers


def _segment_record(
    fields: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, splitting it into segments if needed. The last continuation carries the total length."""
    if len(block) <= segment_bytes:
        yield format_record(fields, block)
        return
    yield format_record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation, block[start : start + segment_bytes])


def _scan_records(
    path_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Stream records from files. Corrupt content ends its file with an error row; an I/O failure fails the task."""
    for (path,) in batches_to_rows(path_batches):
        filesystem, fs_path = resolve_filesystem(path)
        with filesystem.open_input_stream(fs_path, compression=None) as raw_stream:
            stream = (
                gzip.GzipFile(fileobj=raw_stream, mode="rb")
                if path.endswith(".gz")
                else io.BufferedReader(raw_stream)
            )
            try:
                yield from (
                    (fields, block, None) for fields, block in parse_records(stream)
                )
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                yield {}, b"", f"{path}: {exc}"


def _get_origin_id(fields: dict[str, str]) -> str | None:
    """Return the id of the record that a segment belongs to. Segments without one are not reassembled."""
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return one row per segmented record: the first segment's fields, the ordered blocks and any validation error."""
    numeric_columns = (
        col(name).try_cast("bigint").alias(name) for name in ("number", "total")
    )
    sorted_segments = array_sort(
        collect_list(struct(*numeric_columns, "fields", "block"))
    )
    grouped = segments.groupBy("origin").agg(sorted_segments.alias("parts"))
    grouped = grouped.withColumn(
        "parts", expr("filter(parts, (part, at) -> NOT part <=> get(parts, at - 1))")
    )
    error_expr = """CASE
        WHEN parts.number != sequence(1L, size(parts)) THEN 'segments are missing or in conflict'
        WHEN element_at(parts, -1).total IS NULL THEN 'the last segment is missing'
        WHEN element_at(parts, -1).total != aggregate(parts, 0L, (bytes, part) -> bytes + length(part.block))
            THEN 'the segments differ from their total length' END AS error"""
    return grouped.selectExpr(
        "origin", "parts[0].fields AS fields", "parts.block", error_expr
    )


def _decode_record(
    fields: dict[str, str], block: bytes, error: str | None
) -> Iterator[tuple]:
    """Yield one row for a response, a revisit or a record with an error, and skip all other records."""
    record_type = fields.get("warc-type")
    page_id = None
    payload = None
    digest = None
    if error is None and record_type not in ("response", "revisit"):
        return
    try:
        if not -(2**63) <= int(fields.get("page-id", 0)) < 2**63:
            raise ValueError("the page id exceeds 64 bits")
        page_id = int(fields["page-id"]) if "page-id" in fields else None
        algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        if algorithm.lower() == "sha1":
            digest = (
                declared_digest.lower()
                if len(declared_digest) == 40
                else base64.b32decode(declared_digest, casefold=True).hex()
            )
        if record_type == "response" and error is None:
            content = (
                parse_http_payload(block)
                if fields.get("content-type", "").startswith("application/http")
                else block
            )
            actual_digest = hashlib.sha1(content).hexdigest()
            if digest not in (None, actual_digest):
                raise ValueError("the payload differs from its digest")
            payload, digest = content, actual_digest
    except ValueError as exc:
        error = str(exc)
    payload_bytes = None if payload is None else len(payload)
    yield fields.get("warc-record-id"), record_type, page_id, fields.get(
        "warc-target-uri"
    ), payload, payload_bytes, digest, error
