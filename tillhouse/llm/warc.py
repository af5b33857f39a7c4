"""Encode and decode individual WARC records (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import IO, NamedTuple

_VERSION = "WARC/1.1"
_GZIP_MAGIC = b"\x1f\x8b"


class Record(NamedTuple):
    """A record's WARC and HTTP headers, keyed by lowercase name, and its payload.

    The payload is returned as archived: transfer and content encodings are not decoded.
    """

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def encode_head(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Encode the start line and headers of a WARC record or an HTTP message."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a separate gzip member so that it can be read independently."""
    head = encode_head(_VERSION, {**headers, "Content-Length": len(block)})
    return gzip.compress(head + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def decode_records(source: IO[bytes]) -> Iterator[Record]:
    """Yield the records of a plain or gzipped stream. Raises ``ValueError`` on a corrupt record."""
    stream = io.BufferedReader(source)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    while line := stream.readline():
        if line.isspace():
            continue
        headers = _decode_headers(stream)
        if (
            not line.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError("a WARC header is damaged")
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError("a WARC record is cut short")
        message, http_headers = io.BytesIO(block), {}
        if re.match("application/http", headers.get("content-type", ""), re.IGNORECASE):
            message.readline()
            http_headers = _decode_headers(message)
        yield Record(headers, http_headers, message.read())


def _decode_headers(stream: IO[bytes]) -> dict[str, str]:
    headers: dict[str, str] = {}
    name = None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name is not None and line[0] in " \t":
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip(" \t")
    return headers
