"""Read and write WARC 1.1 records (ISO 28500), one gzip member each to allow random access by offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_READ_BYTES = 16 * 1024
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated, is not a sequence of compressed records, or fails digest validation."""


@dataclass(frozen=True)
class Record:
    fields: dict[str, str]
    block: bytes

    def get(self, name: str) -> str | None:
        """Look up a header field case-insensitively. Assumes lowercase keys, as in parsed records."""
        return self.fields.get(name.lower())

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP headers."""
        is_http = (self.get("Content-Type") or "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def compress_record(fields: dict[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record) tuples, keeping one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise CorruptArchiveError(f"the record at byte {offset} is cut short")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the record at byte {offset} is not valid gzip"
                ) from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, _parse_record(b"".join(chunks), offset)
        offset += length


def _parse_record(content: bytes, offset: int) -> Record:
    header, _, body = content.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    record = Record(fields, body.removesuffix(_BLANK_LINE))
    if not version.startswith("WARC/") or record.get("Content-Length") != str(
        len(record.block)
    ):
        raise CorruptArchiveError(
            f"the gzip member at byte {offset} is not one WARC record"
        )
    return record
