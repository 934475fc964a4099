"""Parse and serialize WARC records (ISO 28500), and parse the HTTP responses they contain."""

import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A record that declares a larger Content-Length is treated as malformed, which bounds the reader's memory use.
MAX_BLOCK_BYTES = 1 << 29
_MAX_HEADER_BYTES = 1 << 22

_VERSION_PATTERN = re.compile(rb"WARC/[0-9]\.[0-9]+\r\n")
_VERSION_BYTES = 16
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(
    r"^([^\s:]+):[ \t]?([^\r\n]*(?:\r?\n[ \t][^\r\n]*)*)", re.MULTILINE
)
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")

_HTTP_HEAD_PATTERN = re.compile(
    rb"HTTP/[0-9.]+ +(-?[0-9]{1,9})\b(.*?)\r?\n\r?\n", re.DOTALL
)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET_PATTERN = re.compile(r""";\s*charset\s*=\s*["']?([^\s;"']+)""", re.IGNORECASE)


class Record(NamedTuple):
    """A WARC record at ``offset`` in the decompressed file. If ``problem`` is set, its headers may be incomplete."""

    offset: int
    headers: dict[str, str]
    block: bytes | None = None
    problem: str | None = None


class Response(NamedTuple):
    """An HTTP response whose ``body`` has been de-chunked and decompressed."""

    status: int
    headers: dict[str, str]
    body: bytes


def serialize_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record. Headers set to None are omitted, and line breaks in values are percent-encoded."""
    fields = [
        (name, value)
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields
    ]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_records(chunks: Iterator[bytes]) -> Iterator[Record]:
    """Stream records from a file's consecutive chunks, buffering only one record at a time.

    Incomplete records are flagged as 'truncated' and invalid data as 'malformed'. Parsing resumes at the next version
    line, so no complete records are lost in either case.
    """
    buffer = _ReadBuffer(chunks)
    while buffer.skip_line_breaks():
        record, size = _parse_next_record(buffer)
        yield record
        if record.problem:
            buffer.skip_to_next_version()
        else:
            buffer.skip(size)


def parse_http_response(block: bytes) -> Response | None:
    """Parse the HTTP response in a record's block, or return None if there is none."""
    if not (head_match := _HTTP_HEAD_PATTERN.match(block)):
        return None
    headers = _parse_header_fields(head_match[2].decode("latin-1"))
    body = block[head_match.end() :]
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    if headers.get("content-encoding", "").strip().lower() in (
        "gzip",
        "x-gzip",
        "deflate",
    ):
        body = _decompress_body(body)
    return Response(int(head_match[1]), headers, body)


def parse_charset(content_type: str) -> str | None:
    return (match := _CHARSET_PATTERN.search(content_type)) and match[1]


def decode_body(body: bytes, charset: str | None) -> str:
    """Decode the body, falling back to UTF-8 if the charset is missing or unknown. Invalid bytes become U+FFFD."""
    try:
        return (
            body.decode(charset or "utf-8", "replace").encode(errors="replace").decode()
        )
    except (LookupError, ValueError):
        return body.decode("utf-8", "replace")


class _ReadBuffer:
    """Buffers the bytes that have been read but not yet consumed, starting at ``offset`` in the file."""

    def __init__(self, chunks: Iterator[bytes]):
        self.data = bytearray()
        self.offset = 0
        self._chunks = chunks

    def holds(self, size: int) -> bool:
        while len(self.data) < size and (chunk := next(self._chunks, None)):
            self.data += chunk
        return len(self.data) >= size

    def skip(self, size: int) -> None:
        del self.data[:size]
        self.offset += size

    def skip_line_breaks(self) -> bool:
        """Skip leading CR and LF bytes, and return whether any data remains."""
        while self.holds(1) and self.data[0] in b"\r\n":
            self.skip(1)
        return bool(self.data)

    def skip_to_next_version(self) -> None:
        self.skip(1)
        while not (version_match := _VERSION_PATTERN.search(self.data)):
            self.skip(max(0, len(self.data) - _VERSION_BYTES))
            if not self.holds(len(self.data) + 1):
                break
        self.skip(version_match.start() if version_match else len(self.data))


def _parse_next_record(buffer: _ReadBuffer) -> tuple[Record, int]:
    data = buffer.data
    while (header_end := data.find(_BLANK_LINE, 0, _MAX_HEADER_BYTES)) < 0:
        if len(data) >= _MAX_HEADER_BYTES or not buffer.holds(len(data) + 1):
            break
    if not b"WARC/".startswith(data[:5]):
        return Record(buffer.offset, {}, problem="malformed"), 0
    header_bytes = data[: header_end + 2 if header_end >= 0 else _MAX_HEADER_BYTES]
    if (next_header := _find_next_header(header_bytes)) or header_end < 0:
        complete_lines = header_bytes[
            : next_header.start() if next_header else None
        ].rpartition(b"\r\n")[0]
        return (
            Record(
                buffer.offset,
                _parse_header_fields(complete_lines.decode(errors="replace")),
                problem="truncated",
            ),
            0,
        )
    headers = _parse_header_fields(header_bytes.decode(errors="replace"))
    content_length = headers.get("content-length", "").strip()
    if (
        not re.fullmatch("[0-9]{1,18}", content_length)
        or int(content_length) > MAX_BLOCK_BYTES
    ):
        return Record(buffer.offset, headers, problem="malformed"), 0
    start = header_end + len(_BLANK_LINE)
    end = start + int(content_length)
    buffer.holds(end + len(_BLANK_LINE))
    if len(data) < end or not _BLANK_LINE.startswith(
        data[end : end + len(_BLANK_LINE)]
    ):
        return Record(buffer.offset, headers, problem="truncated"), 0
    return Record(buffer.offset, headers, bytes(data[start:end])), min(
        len(data), end + len(_BLANK_LINE)
    )


def _find_next_header(header_bytes: bytearray) -> re.Match | None:
    """Find the start of another record within a header. A URL can end like a version line, so WARC-Type must follow."""
    match = _VERSION_PATTERN.search(header_bytes, 1)
    return (
        match
        if match
        and "warc-type"
        in _parse_header_fields(header_bytes[match.end() :].decode(errors="replace"))
        else None
    )


def _parse_header_fields(header_text: str) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name. Duplicate names keep their first value."""
    fields = reversed(_FIELD_PATTERN.findall(header_text))
    return {
        name.lower(): _LINE_FOLD_PATTERN.sub(" ", value) if "\n" in value else value
        for name, value in fields
    }


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Some crawlers de-chunk it but keep the header, so an unchunked body is left unchanged."""
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(body, position)) and (
        chunk_size := int(size_match[1], 16)
    ):
        position = min(size_match.end() + chunk_size, len(body))
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if size_match else body


def _decompress_body(body: bytes) -> bytes:
    """Decompress the body, or return it unchanged if it isn't validly compressed or would exceed ``MAX_BLOCK_BYTES``."""
    decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
    try:
        decompressed = decompressor.decompress(body, MAX_BLOCK_BYTES)
    except zlib.error:
        return body
    return decompressed if decompressor.eof else body
