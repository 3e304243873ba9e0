"""Find the gzip members that start in a byte range of an archive, without reading earlier bytes."""

import re
import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from watchfloor.llm.warc.records import BLANK_LINE, GZIP_WBITS

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_VERSION_PREFIX = b"WARC/"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_MAX_HEADER_BYTES = 1 << 20
_MAX_STORED_BLOCK = 65_535
_FETCH_BYTES = 1 << 20
_CHUNK_BYTES = 8 << 10


class Member(NamedTuple):
    """A WARC record with lowercased header names. Empty `headers` indicate corrupt data."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


class ArchiveReader:
    """Buffered random-access reader for an open archive file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def members(self, start: int, end: int) -> Iterator[Member]:
        """Yield this byte range's members. Ranges that partition a file yield each exactly once.

        A candidate must decompress to a WARC record with the declared length and a valid checksum.
        A record *nested* in a payload can pass these checks if deflate stored it uncompressed.
        Stored blocks have a maximum size, so a candidate is confirmed once contiguous members
        extend beyond that size or reach the end of the file. Members too close to a following
        corrupt region to be confirmed belong to the range that reached them via a confirmed chain.
        """
        offset = self._find_magic(start, end) if start else 0
        while offset < min(end, self.size):
            is_confirmed, pending = offset == 0, deque()
            while member := self._inflate(offset):
                pending.append(member)
                offset = member.end
                while pending and (
                    offset == self.size
                    or offset - pending[0].offset > _MAX_STORED_BLOCK
                ):
                    if pending[0].offset >= end:
                        return
                    is_confirmed = True
                    yield pending.popleft()
            if is_confirmed and offset < self.size:
                yield from pending
                yield Member(offset, offset, {}, b"")
            offset = self._find_magic(offset + 1, end)

    def _piece(self, offset: int) -> bytes:
        buffered_end = self._start + len(self._buffer)
        if offset < self._start or buffered_end < min(offset + _CHUNK_BYTES, self.size):
            self._start, self._buffer = offset, self._file.read_at(_FETCH_BYTES, offset)
        return self._buffer[offset - self._start : offset - self._start + _CHUNK_BYTES]

    def _find_magic(self, start: int, end: int) -> int:
        for offset in range(
            start, min(end, self.size), _CHUNK_BYTES - len(_GZIP_MAGIC) + 1
        ):
            if (index := self._piece(offset).find(_GZIP_MAGIC)) >= 0:
                return offset + index
        return end

    def _inflate(self, offset: int) -> Member | None:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        data = bytearray()
        position = offset
        headers = None
        block_start = 0
        size = _MAX_HEADER_BYTES
        while not decompressor.eof and position < self.size and len(data) <= size:
            chunk = self._piece(position)
            position += len(chunk)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not _WARC_VERSION_PREFIX.startswith(data[: len(_WARC_VERSION_PREFIX)]):
                return None
            if headers is None and (header_end := data.find(BLANK_LINE)) >= 0:
                headers = _parse_headers(data[:header_end])
                block_start = header_end + len(BLANK_LINE)
                length = headers.get("content-length", "")
                if "warc-type" not in headers or not re.fullmatch(
                    "[0-9]{1,18}", length
                ):
                    return None
                size = block_start + int(length) + len(BLANK_LINE)
        if not (
            decompressor.eof
            and headers
            and len(data) == size
            and data.endswith(BLANK_LINE)
        ):
            return None
        block = bytes(data[block_start : -len(BLANK_LINE)])
        return Member(offset, position - len(decompressor.unused_data), headers, block)


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    lines = _FOLDED_LINE.sub(" ", header_bytes.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}
