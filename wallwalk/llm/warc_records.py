"""Serialize and parse WARC 1.1 (ISO 28500) records and the HTTP messages they contain."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC_RE = re.compile(b"\x1f\x8b\x08")
_RECORD_START_RE = re.compile(rb"WARC/\d+\.\d+\r\n")
_PADDING_RE = re.compile(rb"\x00*")
_GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
_INFLATE_CHUNK_BYTES = 2**14
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked", re.IGNORECASE | re.MULTILINE
)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record without the trailing ``RECORD_END``. Headers set to ``None`` are omitted."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
    )


class _GzipMemberReader(io.RawIOBase):
    """Decompress consecutive gzip members from offset ``start``. ``member_start`` is the current member's offset."""

    def __init__(self, archive: bytes, start: int) -> None:
        self._archive = archive
        self._position = start
        self.member_start = start
        self._member = zlib.decompressobj(_GZIP_WINDOW_BITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data:
            if self._member.eof:
                self._position = self.member_start = _PADDING_RE.match(
                    self._archive, self._position
                ).end()
                if self._position == len(self._archive):
                    break
                self._member = zlib.decompressobj(_GZIP_WINDOW_BITS)
            compressed = self._archive[
                self._position : self._position + _INFLATE_CHUNK_BYTES
            ]
            data = self._member.decompress(compressed, len(buffer))
            if not (compressed or data or self._member.eof):
                raise EOFError("the member is cut off")
            self._position += len(compressed) - len(
                self._member.unused_data or self._member.unconsumed_tail
            )
        buffer[: len(data)] = data
        return len(data)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(headers, block)`` for each record of a plain or gzipped archive, with header names lowercased.

    A corrupt, truncated or non-WARC region yields one item with the headers parsed so far and a ``None`` block. Parsing
    then resumes at the next record or, in a gzipped archive, at the next member that starts with a record.
    """
    resync_pattern = (
        _GZIP_MAGIC_RE if _GZIP_MAGIC_RE.match(archive) else _RECORD_START_RE
    )
    start, in_corrupt_region = 0, False
    while True:
        corrupt_offset = None
        for offset, headers, block in _parse_until_corrupt(archive, start):
            if headers or not in_corrupt_region:
                yield headers, block
            in_corrupt_region = block is None
            corrupt_offset = offset if in_corrupt_region else None
        if corrupt_offset is None or not (
            match := resync_pattern.search(archive, corrupt_offset + 1)
        ):
            return
        start = match.start()


def _parse_until_corrupt(
    archive: bytes, start: int
) -> Iterator[tuple[int, dict[str, str], bytes | None]]:
    """Yield ``(offset, headers, block)`` from ``start`` on. The offset is that of the record or its gzip member."""
    if _GZIP_MAGIC_RE.match(archive, start):
        gzip_reader = _GzipMemberReader(archive, start)
        stream = io.BufferedReader(gzip_reader, 2**18)
    else:
        gzip_reader, stream = None, io.BytesIO(archive)
        stream.seek(start)
    offset, headers = None, {}
    try:
        for line in stream:
            if not line.isspace():
                offset = (
                    gzip_reader.member_start
                    if gzip_reader
                    else stream.tell() - len(line)
                )
                if not line.startswith(b"WARC/"):
                    raise ValueError("no record starts here")
                headers = _read_headers(stream)
                content_length = int(headers["content-length"])
                block = stream.read(content_length)
                if (
                    len(block) != content_length
                    or stream.read(len(RECORD_END)) != RECORD_END
                ):
                    raise ValueError("the record does not end where it says")
                yield offset, headers, block
                offset, headers = None, {}
    except (EOFError, KeyError, MemoryError, OverflowError, ValueError, zlib.error):
        yield gzip_reader.member_start if offset is None else offset, headers, None


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    raw_headers = b"".join(iter(stream.__next__, b"\r\n")).decode(errors="replace")
    fields = (
        line.partition(":")
        for line in raw_headers.replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return an HTTP message's body with any chunked encoding decoded, or ``None`` if the message is malformed."""
    raw_headers, separator, body = message.partition(b"\r\n\r\n")
    if not separator:
        return None
    if not _CHUNKED_HEADER_PATTERN.search(raw_headers):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        start = size_match.end()
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        offset = start + size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[start : start + size])
    return None
