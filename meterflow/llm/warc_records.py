"""Parse and serialize WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[^\s:]++:|[ \t])[^\r\n]*+\r\n)*+")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
_GZIP_WBITS = 31
_GZIP_LEVEL = 3

_INITIAL_READ_BYTES = 2**12
_READ_AHEAD_BYTES = 2**20
MAX_HEADER_BYTES = 2**24


class WarcRecord(NamedTuple):
    """A parsed WARC record with lowercase header names."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        if self.headers.get("content-type", "").lower().startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def format_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting headers whose value is None."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    record = b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS) if compress else record


class ArchiveReader:
    """Buffered reader that parses candidate records at arbitrary file offsets."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.size = file.size()
        self._buffer, self._buffered_from = b"", 0
        self.is_compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC

    def magic_offsets(self, start: int, end: int) -> list[int]:
        """Return the offsets in ``[start, end)`` where a record's magic bytes begin."""
        magic = GZIP_MAGIC if self.is_compressed else PLAIN_MAGIC
        data = self._read(start, end - start + len(magic) - 1)
        return [start + match.start() for match in re.finditer(re.escape(magic), data)]

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no well-formed record starts at ``offset``."""
        if self.is_compressed:
            return self._inflate(offset)[1]
        header_bytes = self._head(offset)
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(header_bytes)):
            return None
        end = offset + len(header_bytes) + int(length_match[1])
        is_terminated = (
            end < self.size
            and self._read(end, len(_BLANK_LINE), ahead=False) == _BLANK_LINE
        )
        return end + len(_BLANK_LINE) if is_terminated else None

    def record(self, offset: int) -> tuple[WarcRecord, int] | None:
        """Return the record at ``offset`` and the next offset, or None if it is not well-formed."""
        if self.is_compressed:
            data, end = self._inflate(offset)
        elif end := self.successor(offset):
            data = self._read(offset, end - offset)
        if end is None:
            return None
        header_bytes, _, body = data.partition(_BLANK_LINE)
        lines = _LINE_FOLDING_PATTERN.sub(
            " ", header_bytes.decode(errors="replace")
        ).split("\r\n")[1:]
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        return WarcRecord(headers, body[: -len(_BLANK_LINE)]), end

    def _head(self, offset: int) -> bytes:
        """Return an uncompressed record's header and trailing blank line, or empty bytes if invalid."""
        size = _INITIAL_READ_BYTES
        while size <= MAX_HEADER_BYTES and (
            match := _HEADER_PATTERN.match(data := self._read(offset, size))
        ):
            line_end = data.find(b"\r\n", match.end())
            if line_end >= 0:
                return data[: line_end + 2] if line_end == match.end() else b""
            size *= 16
        return b""

    def _inflate(self, offset: int) -> tuple[bytes, int | None]:
        """Return a decompressed gzip member and its end offset, if it contains exactly one record.

        Decompression stops as soon as the member cannot be a single record. It may be a compressed
        download inside a payload, or an entire archive in one member, and too large for memory.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        size = _INITIAL_READ_BYTES
        try:
            while (
                not decompressor.eof
                and _is_valid_record_prefix(content)
                and (data := self._read(offset, size))
            ):
                content += decompressor.decompress(data)
                offset, size = offset + len(data), min(4 * size, _READ_AHEAD_BYTES)
        except zlib.error:
            return b"", None
        if decompressor.eof and _is_single_record(content):
            return bytes(content), offset - len(decompressor.unused_data)
        return b"", None

    def _read(self, offset: int, length: int, ahead: bool = True) -> bytes:
        length = min(length, self.size - offset)
        start = offset - self._buffered_from
        if start < 0 or start + length > len(self._buffer):
            if not ahead:
                return self._file.read_at(length, offset)
            self._buffer = self._file.read_at(max(length, _READ_AHEAD_BYTES), offset)
            self._buffered_from, start = offset, 0
        return self._buffer[start : start + length]


def _parse_record_size(data: bytearray) -> int | None:
    """Return the declared size of the first record in ``data``, or None without a complete header."""
    block_offset = data.find(_BLANK_LINE) + len(_BLANK_LINE)
    length_match = data.startswith(PLAIN_MAGIC) and _CONTENT_LENGTH_PATTERN.search(
        data, 0, block_offset
    )
    return (
        block_offset + int(length_match[1]) + len(_BLANK_LINE) if length_match else None
    )


def _is_valid_record_prefix(data: bytearray) -> bool:
    """Return whether a gzip member whose content starts with ``data`` could be exactly one record."""
    has_magic = PLAIN_MAGIC.startswith(data[: len(PLAIN_MAGIC)])
    return has_magic and len(data) <= (_parse_record_size(data) or MAX_HEADER_BYTES)


def _is_single_record(data: bytearray) -> bool:
    return _parse_record_size(data) == len(data) and data.endswith(_BLANK_LINE)
