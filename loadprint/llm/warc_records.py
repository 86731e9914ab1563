"""Read WARC records by byte offset from uncompressed or per-record gzipped archives."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs

# Magic bytes for uncompressed and gzipped records, and the record terminator.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

GZIP_WBITS = 31
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n){0,1000})"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_FIRST_READ, _LARGEST_READ = 4 << 10, 32 << 10


class WarcRecord(NamedTuple):
    """A parsed WARC record. Header names are lowercased; ``http_head`` is None for non-HTTP records."""

    headers: dict[str, str]
    http_head: str | None
    payload: bytes


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path (not percent-encoded) to an Arrow file system and path."""
    scheme, authority, uri_path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", path
    ).groups("")
    file_system, root = pyarrow.fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/"
    )
    return file_system, root.rstrip("/") + uri_path


class ArchiveRange:
    """A buffered byte range of an open archive. Records that start in the range may extend past its end."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._held = file.read_at(min(end + _LARGEST_READ, self._size) - start, start)
        self._gzipped = self._read(0, len(GZIP_MAGIC)) == GZIP_MAGIC

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each candidate record in the range.

        Candidates may be false positives, since a payload can contain arbitrary bytes, including whole records.
        """
        for match in re.finditer(
            re.escape(GZIP_MAGIC if self._gzipped else PLAIN_MAGIC), self._held
        ):
            offset = self._start + match.start()
            if offset >= self._end:
                return
            next_offset = (
                self._inflate(offset, keep=False)[1]
                if self._gzipped
                else self._plain_end(offset)
            )
            if next_offset:
                yield offset, next_offset

    def records(self) -> Iterator[tuple[int, WarcRecord]]:
        """Yield ``(offset, record)`` pairs. The range must start and end on record boundaries."""
        offset = self._start
        while offset < self._end:
            if self._gzipped:
                raw, next_offset = self._inflate(offset, keep=True)
            else:
                next_offset = self._plain_end(offset)
                raw = self._read(offset, next_offset - offset)
            yield offset, _parse_record(raw, offset)
            offset = next_offset

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        buffer_offset = offset - self._start
        if 0 <= buffer_offset <= len(self._held) - length:
            return self._held[buffer_offset : buffer_offset + length]
        return self._file.read_at(length, offset) if length else b""

    def _plain_end(self, offset: int) -> int | None:
        read_size = _FIRST_READ
        while header_match := _HEADER_PATTERN.match(
            data := self._read(offset, read_size)
        ):
            if data.startswith(b"\r\n", header_match.end()):
                record_length = _declared_length(header_match)
                return (
                    offset + record_length
                    if record_length and offset + record_length <= self._size
                    else None
                )
            if len(data) < read_size or data.find(b"\n", header_match.end()) >= 0:
                break
            read_size *= 4
        return None

    def _inflate(self, offset: int, keep: bool) -> tuple[bytes, int | None]:
        """Return a gzip member's decompressed content (if ``keep``) and end offset (None if not a complete record)."""
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        prefix = b""
        read_size = _FIRST_READ
        while not decompressor.eof and (data := self._read(offset, read_size)):
            try:
                chunk = decompressor.decompress(data)
            except zlib.error:
                return b"", None
            prefix += chunk[: len(PLAIN_MAGIC) - len(prefix)]
            if keep:
                chunks.append(chunk)
            offset = offset + len(data)
            read_size = min(2 * read_size, _LARGEST_READ)
        is_complete = decompressor.eof and prefix == PLAIN_MAGIC
        return b"".join(chunks), (
            offset - len(decompressor.unused_data) if is_complete else None
        )


def _declared_length(header_match: re.Match) -> int | None:
    """Return the declared record size in bytes, including the header, separator, content and terminator."""
    length_match = _CONTENT_LENGTH_PATTERN.search(header_match[1])
    return length_match and header_match.end() + 2 + int(length_match[1]) + len(
        BLANK_LINE
    )


def _parse_record(raw: bytes, offset: int) -> WarcRecord:
    header_match = _HEADER_PATTERN.match(raw)
    if (
        not header_match
        or _declared_length(header_match) != len(raw)
        or not raw.endswith(BLANK_LINE)
    ):
        raise ValueError(
            f"The record at byte {offset} does not have the length that it declares"
        )
    lines = re.sub(r"\r\n[ \t]+", " ", header_match[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content = raw[header_match.end() + 2 : -len(BLANK_LINE)]
    if not headers.get("content-type", "").startswith("application/http"):
        return WarcRecord(headers, None, content)
    http_head, _, payload = content.partition(BLANK_LINE)
    return WarcRecord(headers, http_head.decode("latin-1"), payload)
