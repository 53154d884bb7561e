"""Locate ZIP members from the central directory using a few range reads.

Record layouts follow the .ZIP File Format Specification (PKWARE APPNOTE), section 4.3.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _StructLayout(struct.Struct):
    """A picklable ``struct.Struct`` that can be sent to executors."""

    def __reduce__(self) -> tuple:
        return struct.Struct, (self.format,)


_END_RECORD = _StructLayout("<4s8xIIH")
_ZIP64_LOCATOR = _StructLayout("<4s4xQ4x")
_ZIP64_END_RECORD = _StructLayout("<4s36xQQ")
_CENTRAL_HEADER = _StructLayout("<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = _StructLayout("<4s22xHH")
_EXTRA_HEADER = _StructLayout("<HH")
_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_READ_BYTES = 2**18


class CorruptArchiveError(ValueError):
    """Raised when a package, index or record is malformed."""


class ZipMember(NamedTuple):
    """An archive member whose raw data occupies ``size`` bytes starting at ``offset``."""

    name: str
    method: int
    offset: int
    size: int


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    size, offset = _locate_central_directory(file)
    directory, pos = read_range(file, offset, size), 0
    while pos < size:
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _fields(
                _CENTRAL_HEADER, b"PK\1\2", directory[pos : pos + _CENTRAL_HEADER.size]
            )
        )
        pos += _CENTRAL_HEADER.size
        variable_fields = directory[pos : pos + sum(lengths)]
        pos = pos + sum(lengths)
        name = variable_fields[: lengths[0]].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = variable_fields[lengths[0] :][: lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        local_lengths = _fields(
            _LOCAL_HEADER,
            b"PK\3\4",
            read_range(file, header_offset, _LOCAL_HEADER.size),
        )
        yield ZipMember(
            name,
            method,
            header_offset + _LOCAL_HEADER.size + sum(local_lengths),
            compressed_size,
        )


def iter_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a member's non-empty lines, reading in blocks. ``.gz`` members are also gunzipped."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    end = member.offset + member.size
    starts = range(member.offset, end, _READ_BYTES)
    blocks = (
        read_range(file, start, min(_READ_BYTES, end - start)) for start in starts
    )
    if member.method == DEFLATED:
        blocks = _decompress_blocks(blocks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        blocks = _decompress_blocks(blocks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from filter(None, lines)
    if partial_line:
        yield partial_line


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    if offset < 0 or size < 0 or offset + size > file.size():
        raise CorruptArchiveError(f"the {size} bytes at {offset} lie outside the file")
    return file.read_at(size, offset)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 end record if present."""
    tail_size = min(
        file.size(), _ZIP64_LOCATOR.size + _END_RECORD.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    pos = max(0, tail_size - _END_RECORD.size + 4)
    # The archive comment can also contain the signature. The real record's comment ends at EOF.
    while (pos := tail.rfind(b"PK\5\6", 0, pos)) >= 0:
        _, size, offset, comment_size = _END_RECORD.unpack_from(tail, pos)
        if pos + _END_RECORD.size + comment_size == tail_size:
            locator = tail[:pos][-_ZIP64_LOCATOR.size :]
            if not locator.startswith(b"PK\6\7"):
                return size, offset
            (record_offset,) = _fields(_ZIP64_LOCATOR, b"PK\6\7", locator)
            return _fields(
                _ZIP64_END_RECORD,
                b"PK\6\6",
                read_range(file, record_offset, _ZIP64_END_RECORD.size),
            )
    raise CorruptArchiveError("there is no ZIP directory at the end of the file")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace each value that overflowed 32 bits with the next one in the ZIP64 extra field."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    while overflow_count and len(extra) >= _EXTRA_HEADER.size:
        header_id, size = _EXTRA_HEADER.unpack_from(extra)
        field = extra[_EXTRA_HEADER.size :][:size]
        extra = extra[_EXTRA_HEADER.size + size :]
        if header_id == _ZIP64_EXTRA_ID and len(field) >= 8 * overflow_count:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", field))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
    if overflow_count:
        raise CorruptArchiveError("a member lacks its ZIP64 sizes")
    return values


def _fields(layout: struct.Struct, signature: bytes, record: bytes) -> tuple:
    if len(record) != layout.size or not record.startswith(signature):
        raise CorruptArchiveError(f"expected a record that starts with {signature!r}")
    return layout.unpack(record)[1:]


def _decompress_blocks(blocks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for block in blocks:
        while block:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(block)
            block = decompressor.unused_data
    if not decompressor.eof:
        raise CorruptArchiveError("a compressed member is cut short")
