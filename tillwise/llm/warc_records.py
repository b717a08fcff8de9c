"""Serialize and parse individual WARC 1.1 records, either uncompressed or as one gzip member per record."""

import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 31
_GZIP_LEVEL = 3
_READ_BYTES = 4096
_MAX_HEADER_LINE_BYTES = 2**24


class MalformedRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


def format_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record, omitting fields that are None. Field values must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = header + BLANK_LINE + block + BLANK_LINE
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS) if compressed else record


def read_record(stream: BinaryIO, compressed: bool) -> tuple[dict[str, str], bytes]:
    """Read the next record and return its header fields, keyed by lowercase name, and its content block."""
    if compressed:
        stream = io.BytesIO(b"".join(_inflate_member(stream)))
    fields, length = _read_header(stream)
    block = stream.read(length)
    _read_trailer(stream)
    if compressed and stream.read(1):
        raise MalformedRecordError("a gzip member holds more than one record")
    return fields, block


def skip_record(stream: BinaryIO, compressed: bool, file_bytes: int) -> None:
    """Advance the stream past the next record without keeping its content block in memory."""
    if compressed:
        for _ in _inflate_member(stream):
            pass
    else:
        _, length = _read_header(stream)
        stream.seek(min(stream.tell() + length, file_bytes))
        _read_trailer(stream)


def _inflate_member(stream: BinaryIO) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        data = stream.read(_READ_BYTES)
        if not data:
            raise MalformedRecordError("the gzip member is cut off")
        try:
            yield decompressor.decompress(data)
        except zlib.error as error:
            raise MalformedRecordError(str(error)) from error
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _read_header(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Parse the header fields and content length. An indented line continues the previous field."""
    if stream.readline(len(PLAIN_MAGIC) + 3) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        raise MalformedRecordError("there is no version line")
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_HEADER_LINE_BYTES).decode(errors="replace")
    ) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise MalformedRecordError("a header line has no field")
        name = name.lower()
        fields[name] = value.strip()
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(length) > 18:
        raise MalformedRecordError("there is no valid Content-Length")
    return fields, int(length)


def _read_trailer(stream: BinaryIO) -> None:
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise MalformedRecordError("the block doesn't end where its length says")
