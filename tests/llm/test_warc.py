"""Tests for WARC reading and writing. All archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest

from lagline.llm.warc import read_archives, resolve_revisits, write_archives
from lagline.llm.warc_format import parse_http_payload, parse_records
from lagline.session import create_small_df
from tests.llm.support import make_edge_case_rows
from tests.support import assert_same_rows

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: x\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS + b"5;note=1\r\nHello\r\nA\r\n, archive!\r\n0\r\nTrailer: x\r\n\r\n"
)
PAYLOAD = b"Hello, archive!"


def pages(spark, rows):
    return create_small_df(spark, rows, "page_id bigint, url string, html string")


def record(block, **fields):
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    headers += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n"
    return f"WARC/1.0\r\n{headers}\r\n".encode() + block + b"\r\n\r\n"


def segments(record_id, total=len(CHUNKED_RESPONSE), payload=PAYLOAD):
    """Split a response into twelve segments, enough for numeric and lexicographic order to differ."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    records = [
        record(
            CHUNKED_RESPONSE[:9],
            Type="response",
            Record_ID=record_id,
            Segment_Number=1,
            Payload_Digest=digest,
        )
    ]
    for segment_no in range(2, 13):
        final_fields = {"Segment_Total_Length": total} if segment_no == 12 else {}
        block = CHUNKED_RESPONSE[
            9 * (segment_no - 1) : None if final_fields else 9 * segment_no
        ]
        records.append(
            record(
                block,
                Type="continuation",
                Segment_Origin_ID=record_id,
                Segment_Number=segment_no,
                **final_fields,
            )
        )
    return records


def test_round_trip_preserves_payload_bytes(spark, tmp_path):
    framing_cases = [
        "WARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n" * 30,
        *("x" * size for size in range(590, 620)),
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in make_edge_case_rows() + list(enumerate(framing_cases, 200))
    ]
    archive_dir = f"{tmp_path}/a folder"
    size_options = {"revisit_bytes": 10**9, "segment_bytes": 700, "chunk_bytes": 300}
    files = write_archives(pages(spark, rows), archive_dir, **size_options).collect()
    actual_df = read_archives(spark, archive_dir).select(
        "page_id", "url", "payload", "record_type", "error"
    )
    assert_same_rows(
        actual_df,
        [
            (page_id, url, (html or "").encode(), "response", None)
            for page_id, url, html in rows
        ],
    )

    records = [
        parsed for file in files for parsed in parse_records(gzip.open(file.path))
    ]
    assert (
        sum(file.n_pages for file in files) == len(rows)
        and max(len(block) for _, block in records) == 700
    )
    assert (
        len({fields["warc-record-id"] for fields, _ in records})
        == len(records)
        > 10 * len(rows)
    )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), archive_dir)


def test_deduplicates_payloads_at_or_above_size_threshold(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, None, large_html),
        (9, "http://a/é\r\nX: 1", large_html),
        (None, "b", large_html),
        (2, "c", small_html),
        (3, "d", small_html),
    ]
    write_archives(pages(spark, [*rows, rows[1]]), str(tmp_path))
    index_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    expected = [(1, "about:blank", "revisit", 1000, 9), (None, "b", "revisit", 1000, 9)]
    expected += [(9, "http://a/%C3%A9%0D%0AX:%201", "response", 1000, None)] * 2
    expected += [(2, "c", "response", 999, None), (3, "d", "response", 999, None)]
    assert_same_rows(
        index_df.select("page_id", "url", "record_type", "payload_bytes", "refers_to"),
        expected,
    )
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(large_html.encode())
            for file in tmp_path.iterdir()
        )
        == 2
    )


def test_reassembles_and_validates_segments_across_files(spark, tmp_path):
    records = [
        record(b"software: x", Type="warcinfo"),
        *segments("sound"),
        *segments("twice"),
        *segments("twice"),
    ]
    records += [
        *segments("gap")[:4],
        *segments("gap")[5:],
        *segments("headless")[1:],
        *segments("unfinished")[:-1],
    ]
    records += [*segments("length", total=5), *segments("digest", payload=b"other")]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2][::-1]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    gzip_member = gzip.compress(
        record(CHUNKED_RESPONSE, Type="response", Record_ID="before the cut")
    )
    (tmp_path / "c.warc.gz").write_bytes(gzip_member + gzip_member[:-30])

    results_by_id = {
        row.record_id: row.payload or row.error
        for row in read_archives(spark, str(tmp_path)).collect()
    }
    assert "c.warc.gz" in results_by_id.pop(None)
    assert results_by_id == {
        "sound": PAYLOAD,
        "twice": PAYLOAD,
        "before the cut": PAYLOAD,
        "gap": "segments are missing or in conflict",
        "headless": "segments are missing or in conflict",
        "unfinished": "the last segment is missing",
        "length": "the segments differ from their total length",
        "digest": "the payload differs from its digest",
    }


def test_invalid_headers_affect_only_their_own_record_or_file(spark, tmp_path):
    valid_record = record(CHUNKED_RESPONSE, Type="response", Record_ID="sound")
    orphan_segments = [
        record(b"%d" % i, Type="continuation", Segment_Number=2) for i in range(3)
    ]
    overflow_id_record = valid_record.replace(
        b"sound\r\n", b"huge id\r\nPage-ID: %d\r\n" % 2**63
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join([*orphan_segments, overflow_id_record, valid_record])
    )
    for length in (10**18, 10**30):
        (tmp_path / f"{length}.warc").write_bytes(
            valid_record + b"WARC/1.1\r\nContent-Length: %d\r\n\r\nx" % length
        )

    rows = read_archives(spark, str(tmp_path)).collect()
    assert Counter(
        (row.record_id, row.payload or row.error.rpartition(": ")[2]) for row in rows
    ) == {
        ("sound", PAYLOAD): 3,
        ("huge id", "the page id exceeds 64 bits"): 1,
        (None, "a segment names no record"): 3,
        (None, "a record is cut short"): 2,
    }


@pytest.mark.parametrize(
    "message",
    [
        b"HTTP/1.1 200 OK",
        CHUNKED_HEADERS,
        CHUNKED_HEADERS + b"5\r\nHi\r\n0\r\n",
        CHUNKED_HEADERS + b"-1\r\n",
    ],
)
def test_rejects_malformed_http_framing(message):
    with pytest.raises(ValueError):
        parse_http_payload(message)


@pytest.mark.parametrize(
    "content",
    [b"junk", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_rejects_malformed_records(content):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(content)))
