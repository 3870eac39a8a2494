"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import takewhile
from typing import BinaryIO

_READ_BYTES = 1 << 20
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase names) and content block. Raises ``ValueError`` if malformed."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("expected the start of a record")
        header = b"".join(takewhile(bytes.strip, stream)).decode(errors="replace")
        lines = (
            line.partition(":")
            for line in re.sub(r"\r\n[ \t]+", " ", header).split("\n")
        )
        fields = {name.lower(): value.strip() for name, _, value in lines}
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        yield fields, b"".join(_read_in_chunks(stream, int(fields["content-length"])))


def _read_in_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield the next ``length`` bytes in bounded chunks, so an invalid length cannot cause a huge allocation."""
    while length:
        if not (chunk := stream.read(min(length, _READ_BYTES))):
            raise ValueError("a record is cut short")
        length -= len(chunk)
        yield chunk


def build_http_response(payload: bytes, chunk_bytes: int) -> tuple[bytes, bytes]:
    """Return a response's headers and body, using chunked transfer encoding if the payload exceeds ``chunk_bytes``."""
    if len(payload) <= chunk_bytes:
        return _HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload), payload
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return _HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n", body


def parse_http_payload(message: bytes) -> bytes:
    """Return the response body without chunk framing, extensions or trailers. Raises ``ValueError`` if malformed."""
    header_end = _HEADER_END_PATTERN.search(message)
    if header_end is None:
        raise ValueError("the HTTP head has no end")
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, position = [], header_end.end()
    while size_match := _CHUNK_SIZE_PATTERN.match(message, position):
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        position = size_match.end() + size + 2
        if message[position - 2 : position] != b"\r\n":
            break
        chunks.append(message[size_match.end() : position - 2])
    raise ValueError("the chunked framing is broken")
