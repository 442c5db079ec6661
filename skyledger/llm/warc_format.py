"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
# zlib copies all input that follows a gzip member, so read in small chunks.
_READ_CHUNK_BYTES = 8192
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r\n)?([0-9a-fA-F]+)[^\r\n]*\r\n")

Fields = dict[str, str]


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def compress_record(fields: Fields, block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek to it."""
    lines = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(b"".join([header, block, _BLANK_LINE]), level, _GZIP_WBITS)


def ensure_trailing_zero(members: bytes) -> bytes:
    """Append an empty gzip member unless the stream ends in a zero byte. Only members of 16 MiB or more need this."""
    return (
        members
        if members.endswith(b"\0")
        else members + zlib.compress(b"", wbits=_GZIP_WBITS)
    )


def parse_fields(lines: bytes) -> Fields:
    """Parse header fields, keyed by lower-case name. Folded lines are unfolded and repeated fields are comma-joined."""
    fields: Fields = {}
    name = None
    for line in lines.decode(errors="replace").split("\n"):
        if line[:1] in (" ", "\t") and name in fields:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
            continue
        name, colon, value = line.partition(":")
        name = name.lower()
        if colon:
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def iter_records(archive: bytes | memoryview) -> Iterator[tuple[Fields, bytes]]:
    """Yield the fields and block of each record in a plain or gzipped archive. Raise ``ValueError`` if it is corrupt."""
    buffer, fields = bytearray(), None
    for chunk in _iter_decompressed(memoryview(archive)):
        buffer += chunk
        while buffer:
            if fields is None:
                if (header_end := buffer.find(_BLANK_LINE)) < 0:
                    break
                version, _, lines = (
                    bytes(buffer[:header_end]).lstrip().partition(b"\r\n")
                )
                fields = parse_fields(lines)
                if (
                    not version.startswith(b"WARC/")
                    or not fields.get("content-length", "").isdecimal()
                ):
                    raise ValueError("a record has no WARC version or no length")
                del buffer[: header_end + len(_BLANK_LINE)]
            length = int(fields["content-length"])
            if len(buffer) < length + len(_BLANK_LINE):
                break
            yield fields, bytes(buffer[:length])
            del buffer[: length + len(_BLANK_LINE)]
            fields = None
    if fields is not None or buffer.strip():
        raise ValueError("the last record is cut off")


def parse_http_message(block: bytes) -> tuple[str, Fields, bytes]:
    """Return the start line, headers and body of an HTTP message, decoding chunked transfer encoding."""
    head, _, body = block.partition(_BLANK_LINE)
    first_line, _, lines = head.partition(b"\r\n")
    headers = parse_fields(lines)
    if "chunked" in headers.get(
        "transfer-encoding", ""
    ).lower() and _CHUNK_SIZE_PATTERN.match(body):
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE_PATTERN.match(body, offset)) and int(
            size_match[1], 16
        ):
            offset = min(size_match.end() + int(size_match[1], 16), len(body))
            chunks.append(body[size_match.end() : offset])
        body = b"".join(chunks)
    return first_line.decode(errors="replace"), headers, body


def _iter_decompressed(archive: memoryview) -> Iterator[bytes]:
    chunks = (
        bytes(archive[offset : offset + _READ_CHUNK_BYTES])
        for offset in range(0, len(archive), _READ_CHUNK_BYTES)
    )
    if bytes(archive[:2]) != _GZIP_MAGIC:
        yield from chunks
        return
    decompressor = None
    for data in chunks:
        while data:
            decompressor = decompressor or zlib.decompressobj(_GZIP_WBITS)
            try:
                yield decompressor.decompress(data)
            except zlib.error as error:
                raise ValueError("the compressed data is corrupt") from error
            data, decompressor = (
                (decompressor.unused_data, None)
                if decompressor.eof
                else (b"", decompressor)
            )
    if decompressor:
        raise ValueError("the compressed data is cut off")
