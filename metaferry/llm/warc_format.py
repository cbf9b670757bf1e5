"""Serialize and parse WARC records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

# Marks the start of every record in an archive except the first. It can also occur in a payload.
RECORD_BOUNDARY = b"\nWARC/1."

_BLANK_LINE = b"\r\n\r\n"

# Fast compression with gzip framing.
_LEVEL, _GZIP_BITS = 1, 31


class Record(NamedTuple):
    """A WARC record: header values keyed by lowercase name, and the content block.

    ``damage`` holds the error code if the record is malformed or incomplete.
    """

    headers: dict[str, list[str]]
    block: bytes
    damage: str | None

    def header(self, name: str) -> str | None:
        """Return the first value of a header, or None if it is missing."""
        return self.headers.get(name, [None])[0]


def digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def message(start_line: str, headers: Mapping[str, object], body: bytes = b"") -> bytes:
    """Serialize an HTTP message, or a WARC record without its trailing blank line."""
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Compress a record as its own gzip member so that readers can seek to it.

    The result always ends in a zero byte. A gzip member ends with its uncompressed size in
    little-endian order. At 16 MiB and above the last byte may be nonzero, in which case an empty
    member is appended.
    """
    record = message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    member = zlib.compress(record, _LEVEL, _GZIP_BITS)
    return member + zlib.compress(b"", _LEVEL, _GZIP_BITS) if member[-1] else member


def parse_fields(lines: bytes) -> dict[str, list[str]]:
    """Parse ``name: value`` lines into values keyed by lowercase name, joining folded lines."""
    fields: dict[str, list[str]] = {}
    unfolded = (
        lines.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    for line in unfolded.split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.lower(), []).append(value.strip())
    return fields


def split_message(raw_message: bytes) -> tuple[bytes, bytes, bytes]:
    """Split a WARC record or HTTP message into its start line, header lines and body."""
    head, _, body = raw_message.partition(_BLANK_LINE)
    start_line, _, header_lines = head.partition(b"\r\n")
    return start_line, header_lines, body


def parse_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse records from a file that was split on ``RECORD_BOUNDARY``.

    A record shorter than its Content-Length was split inside its block, and is reassembled.
    """
    chunks = iter(chunks)
    for chunk in chunks:
        _, header_lines, body = split_message(chunk)
        headers = parse_fields(header_lines)
        declared_length = headers.get("content-length", [""])[0]
        if not declared_length.isdecimal() or len(declared_length) > 18:
            yield Record(headers, body, "no_length")
            continue
        length = int(declared_length)
        parts = [body]
        bytes_read = len(body)
        while bytes_read < length and (next_chunk := next(chunks, None)) is not None:
            parts += [RECORD_BOUNDARY, next_chunk]
            bytes_read += len(RECORD_BOUNDARY) + len(next_chunk)
        body = b"".join(parts)
        error_code = (
            "truncated"
            if bytes_read < length
            else "wrong_length" if body[length:].strip() else None
        )
        yield Record(headers, body[:length], error_code)
