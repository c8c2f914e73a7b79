"""Encoding and parsing of WARC records (ISO 28500), uncompressed or one gzip member per record."""

import struct
import zlib
from collections.abc import Iterator, Mapping
from io import SEEK_CUR, BufferedReader

# Gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_GZIP_HEADER_BYTES = len(_GZIP_HEADER_PREFIX) + len(_SKIP_FIELD) + 8

_RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 24
_LINE_CHUNK_BYTES = 512
_BLOCK_CHUNK_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def encode_gzip_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member that stores its own size, so readers can seek past it."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("a WARC header cannot hold a line break")
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = header_text.encode() + block + _RECORD_END
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    body = compressor.compress(record) + compressor.flush() + trailer
    lengths = struct.pack("<II", _GZIP_HEADER_BYTES + len(body), len(record))
    return _GZIP_HEADER_PREFIX + _SKIP_FIELD + lengths + body


class RecordReader:
    """Iterates over record headers. Content blocks are decoded lazily, by calling ``block``."""

    def __init__(self, file: BufferedReader):
        is_gzip = file.peek(2)[:2] == _GZIP_HEADER_PREFIX[:2]
        self._stream = _GzipStream(file) if is_gzip else _PlainStream(file)
        self._unread = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        """Yield each record's headers by lowercase name. Repeated headers are comma-joined."""
        while line := self._stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
            headers = self._headers()
            if not headers.get("content-length", "").isdecimal():
                raise CorruptArchiveError("a record has no valid Content-Length")
            self._unread = int(headers["content-length"])
            yield headers
            self._stream.skip(self._unread)

    def block(self) -> bytes:
        """Read the content block of the current record."""
        size, self._unread = self._unread, 0
        block = self._stream.read(size)
        if len(block) < size:
            raise CorruptArchiveError("the archive ends inside a record")
        return block

    def _headers(self) -> dict[str, str]:
        headers, name = {}, None
        while (line := self._stream.readline().decode(errors="replace")).strip("\r\n"):
            if name and line[0] in " \t":
                headers[name] += " " + line.strip(" \t\r\n")
            else:
                name, _, value = line.partition(":")
                name, value = name.lower(), value.strip(" \t\r\n")
                headers[name] = (
                    f"{headers[name]}, {value}" if name in headers else value
                )
        return headers


class _PlainStream:
    def __init__(self, file: BufferedReader):
        self._file = file
        self.read = file.read

    def readline(self) -> bytes:
        return self._file.readline(_MAX_LINE_BYTES)

    def skip(self, size: int) -> None:
        self._file.seek(size - 1, SEEK_CUR)
        if not self._file.read(1):
            raise CorruptArchiveError("the archive ends inside a record")


class _GzipStream:
    """Stream over concatenated gzip members that decompresses on demand."""

    def __init__(self, file: BufferedReader):
        self._file = file
        self._member = None
        self._ready = b""
        # Only valid for members whose header has the "sl" size field.
        self._member_end, self._not_inflated = None, 0

    def readline(self) -> bytes:
        while b"\n" not in self._ready and len(self._ready) < _MAX_LINE_BYTES:
            if not (chunk := self._inflate(max(_LINE_CHUNK_BYTES, len(self._ready)))):
                break
            self._ready += chunk
        line, line_feed, self._ready = self._ready.partition(b"\n")
        return line + line_feed

    def read(self, size: int) -> bytes:
        return b"".join(self._chunks(size))

    def skip(self, size: int) -> None:
        ends_member = len(self._ready) + self._not_inflated == size + len(_RECORD_END)
        if self._member_end and ends_member and size:
            self._file.seek(self._member_end - 1)
            is_complete = bool(self._file.read(1))
            self._member, self._ready = None, b""
        else:
            is_complete = sum(map(len, self._chunks(size))) == size
        if not is_complete:
            raise CorruptArchiveError("the archive ends inside a record")

    def _chunks(self, size: int) -> Iterator[bytes]:
        chunk, self._ready = self._ready[:size], self._ready[size:]
        yield chunk
        while (size := size - len(chunk)) and (
            chunk := self._inflate(min(size, _BLOCK_CHUNK_BYTES))
        ):
            yield chunk

    def _inflate(self, max_bytes: int) -> bytes:
        """Return up to ``max_bytes`` of decompressed data. The result is empty only at EOF."""
        while True:
            if self._member is None or self._member.eof:
                if not (compressed := self._open_member()):
                    return b""
            else:
                compressed = self._member.unconsumed_tail or self._file.read(max_bytes)
            try:
                chunk = self._member.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if chunk:
                self._not_inflated -= len(chunk)
                return chunk
            if not compressed and not self._member.eof:
                raise CorruptArchiveError("the archive ends inside a gzip member")

    def _open_member(self) -> bytes:
        start = self._file.seek(
            -len(self._member.unused_data) if self._member else 0, SEEK_CUR
        )
        header = self._file.read(_GZIP_HEADER_BYTES)
        self._member = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        self._member_end = None
        has_lengths = header[len(_GZIP_HEADER_PREFIX) : -8] == _SKIP_FIELD
        if has_lengths and header[:4] == _GZIP_HEADER_PREFIX[:4]:
            compressed_size, self._not_inflated = struct.unpack("<II", header[-8:])
            self._member_end = start + compressed_size
        return header
