"""WARC record parsing and serialization. Headers are parsed eagerly; blocks are decompressed and decoded lazily."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with a single extra field, "sl" (skip lengths), holding the member's compressed and uncompressed sizes.
_SIZED_MEMBER_HEADER = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_UINT32_PAIR = struct.Struct("<II")
_HTTP_STATUS = re.compile(rb"HTTP/\S+ (\d{3})")
_HTTP_TRAILERS = re.compile(rb"(?:[\w-]+:.*\n)*\s*")
_MAX_LINE_BYTES = 1 << 20


class WarcError(ValueError):
    """Raised when an archive is corrupt or a record cannot be written."""


class Record:
    """A WARC record with parsed ``headers``, keyed by lowercase name.

    The content block is only readable until the reader advances to the next record.
    """

    def __init__(self, stream: BinaryIO, offset: int):
        self.offset, self._stream = offset, stream
        self.headers = _parse_headers(iter(stream.readline, b""))
        if not self.headers.get("content-length", "").isdecimal():
            raise WarcError(f"the record at byte {offset} has no valid Content-Length")
        self._unread = int(self.headers["content-length"])

    @property
    def http_status(self) -> int | None:
        status_match = _HTTP_STATUS.match(self._http_head[0])
        return int(status_match[1]) if status_match else None

    @cached_property
    def payload(self) -> bytes:
        """The HTTP body with any chunked transfer encoding decoded, or the whole block for non-HTTP records."""
        is_chunked = (
            "chunked" in self._http_head[1].get("transfer-encoding", "").lower()
        )
        body = self._read(self._unread)
        return _decode_chunked_body(body) if is_chunked else body

    def skip_rest(self) -> None:
        """Skip the rest of the block. The last byte is read even on seekable streams to detect truncation."""
        if self._unread > 1 and self._stream.seekable():
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        while self._unread:
            self._read(min(self._unread, _MAX_LINE_BYTES))

    @cached_property
    def _http_head(self) -> tuple[bytes, dict[str, str]]:
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return b"", {}
        return self._read_line(), _parse_headers(iter(self._read_line, b""))

    def _read_line(self) -> bytes:
        line = self._stream.readline(self._unread)
        self._unread -= len(line)
        return line

    def _read(self, size: int) -> bytes:
        data = self._stream.read(size)
        if len(data) < size:
            raise WarcError(f"the record at byte {self.offset} is cut off")
        self._unread -= size
        return data


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses one gzip member. At EOF, the file is positioned at the next member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                io.DEFAULT_BUFFER_SIZE
            )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise WarcError(f"a gzip member is damaged: {error}") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise WarcError("a gzip member is cut off")
        buffer[: len(data)] = data
        return len(data)


def read_records(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive that begin in the byte range ``[start, end)``.

    ``start`` must be a record boundary.
    """
    file.seek(start)
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(start)
    if is_gzipped:
        while file.tell() < end:
            yield from _read_member_records(file)
    else:
        while (line := _read_version_line(file)) and (
            offset := file.tell() - len(line)
        ) < end:
            yield (record := Record(file, offset))
            record.skip_rest()


def _read_member_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records in one gzip member.

    A member with a size header holds a single record, so its unread bytes are skipped without decompression.
    """
    offset = file.tell()
    gzip_header = file.read(len(_SIZED_MEMBER_HEADER) + _UINT32_PAIR.size)
    file.seek(offset)
    stream = io.BufferedReader(_GzipMember(file), 1024)
    while _read_version_line(stream):
        yield (record := Record(stream, offset))
        if gzip_header.startswith(_SIZED_MEMBER_HEADER) and "payload" not in vars(
            record
        ):
            compressed_size, _ = _UINT32_PAIR.unpack_from(
                gzip_header, len(_SIZED_MEMBER_HEADER)
            )
            if compressed_size <= len(gzip_header):
                raise WarcError(
                    f"the record at byte {offset} states an impossible size"
                )
            file.seek(offset + compressed_size - 1)
            if not file.read(1):
                raise WarcError(f"the record at byte {offset} is cut off")
            return
        record.skip_rest()


def serialize_record(
    headers: Iterable[tuple[str, str | None]], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a gzip member with a size header, omitting null headers and adding Content-Length."""
    lines = [
        f"{name}: {value}"
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    if any("\n" in line or "\r" in line for line in lines):
        raise WarcError("a header holds a line break")
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = b"".join([warc_header.encode(), block, b"\r\n\r\n"])
    compressed = zlib.compress(record, compression_level, -zlib.MAX_WBITS)
    sizes = _UINT32_PAIR.pack(
        len(_SIZED_MEMBER_HEADER) + len(compressed) + 2 * _UINT32_PAIR.size, len(record)
    )
    return b"".join(
        [
            _SIZED_MEMBER_HEADER,
            sizes,
            compressed,
            _UINT32_PAIR.pack(zlib.crc32(record), len(record)),
        ]
    )


def _read_version_line(stream: BinaryIO) -> bytes:
    """Skip blank lines and return the next record's WARC version line, or empty bytes at EOF."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise WarcError(f"expected a record but found {line[:40]!r}")
    return line


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers up to the first blank line, unfolding continuation lines and comma-joining repeated headers."""
    headers, name = {}, None
    for line in lines:
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body.

    Some crawlers decode the body but keep the Transfer-Encoding header, so an unparseable body is returned unchanged.
    """
    stream, chunks = io.BytesIO(body), []
    try:
        while chunk_size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(chunk_size))
            if stream.readline().strip():
                return body
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks) if _HTTP_TRAILERS.fullmatch(stream.read()) else body
