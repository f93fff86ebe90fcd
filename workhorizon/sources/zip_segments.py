"""Write ZIP archives from segments compressed independently by different tasks.

Deflate streams flushed to a byte boundary can be concatenated. The task that writes the archive
therefore only copies compressed segments and combines their checksums into each member's CRC-32.
"""

import struct
import zlib
from collections.abc import Iterable
from functools import lru_cache
from typing import IO, NamedTuple

# Sizes and offsets at or above this threshold use ZIP64 fields.
ZIP64_FROM = 1 << 31

# Constants defined by the ZIP and deflate formats.
_CRC_POLYNOMIAL = 0xEDB88320
_LAST_BLOCK = b"\x03\x00"
_SIZES_FOLLOW = 0x08
_DEFLATED = 8
_MIDNIGHT = 0
_FIRST_DAY = 0x21
_PLAIN_VERSION = 20
_ZIP64_VERSION = 45
_IN_ZIP64_FIELD = 0xFFFFFFFF


class DeflateSegment(NamedTuple):
    """Compressed bytes, with the CRC-32 and size of the uncompressed data."""

    deflated: bytes
    crc: int
    size: int


class ZipMember(NamedTuple):
    """A file in the archive. Its uncompressed ``size`` only needs to be accurate to within 2 GiB."""

    name: str
    segments: Iterable[DeflateSegment]
    size: int = 0


def deflate(content: bytes) -> DeflateSegment:
    compressor = zlib.compressobj(1, wbits=-zlib.MAX_WBITS)
    deflated = compressor.compress(content) + compressor.flush(zlib.Z_SYNC_FLUSH)
    return DeflateSegment(deflated, zlib.crc32(content), len(content))


def write_zip(
    target: IO[bytes], members: Iterable[ZipMember], comment: bytes = b""
) -> None:
    """Stream an archive to ``target``, keeping one segment in memory at a time."""
    entries = [_write_member(target, member) for member in members]
    count = len(entries)
    size = sum(map(len, entries))
    offset = target.tell()
    target.write(b"".join(entries))
    if offset >= ZIP64_FROM:
        fields = 44, _ZIP64_VERSION, _ZIP64_VERSION, 0, 0, count, count, size, offset
        target.write(struct.pack("<4sQ2H2I4Q", b"PK\6\6", *fields))
        target.write(struct.pack("<4sIQI", b"PK\6\7", 0, offset + size, 1))
        offset = _IN_ZIP64_FIELD
    target.write(
        struct.pack(
            "<4s4H2IH", b"PK\5\6", 0, 0, count, count, size, offset, len(comment)
        )
    )
    target.write(comment)


def combine_crc32(prefix_crc: int, segment: DeflateSegment) -> int:
    """Return the CRC-32 of a prefix followed by ``segment``, without rereading the data."""
    return (
        _multiply_polynomials(prefix_crc, _crc_shift_polynomial(segment.size))
        ^ segment.crc
    )


def _write_member(target: IO[bytes], member: ZipMember) -> bytes:
    """Write a member and return its central directory entry."""
    name = member.name.encode()
    offset = target.tell()
    is_zip64_size = member.size >= ZIP64_FROM

    def pack_header(crc: int, sizes: list[int], extra: bytes) -> bytes:
        version = _ZIP64_VERSION if extra else _PLAIN_VERSION
        size_fields = [_IN_ZIP64_FIELD] * 2 if is_zip64_size else sizes
        fixed_fields = version, _SIZES_FOLLOW, _DEFLATED, _MIDNIGHT, _FIRST_DAY
        return struct.pack(
            "<5H3I2H", *fixed_fields, crc, *size_fields, len(name), len(extra)
        )

    extra = _zip64_field([0, 0] if is_zip64_size else [])
    target.write(b"PK\3\4" + pack_header(0, [0, 0], extra) + name + extra)
    crc, compressed_size, size = 0, len(_LAST_BLOCK), 0
    for segment in member.segments:
        target.write(segment.deflated)
        crc = combine_crc32(crc, segment)
        compressed_size = compressed_size + len(segment.deflated)
        size = size + segment.size
    descriptor_format = "<4sI2Q" if is_zip64_size else "<4s3I"
    target.write(
        _LAST_BLOCK
        + struct.pack(descriptor_format, b"PK\7\10", crc, compressed_size, size)
    )
    is_zip64_offset = offset >= ZIP64_FROM
    extra = _zip64_field(
        [size, compressed_size] * is_zip64_size + [offset] * is_zip64_offset
    )
    entry_prefix = struct.pack("<4sH", b"PK\1\2", _ZIP64_VERSION)
    offset_field = struct.pack("<10xI", _IN_ZIP64_FIELD if is_zip64_offset else offset)
    return (
        entry_prefix
        + pack_header(crc, [compressed_size, size], extra)
        + offset_field
        + name
        + extra
    )


def _zip64_field(values: list[int]) -> bytes:
    return (
        struct.pack(f"<2H{len(values)}Q", 1, 8 * len(values), *values)
        if values
        else b""
    )


@lru_cache(maxsize=1 << 16)
def _crc_shift_polynomial(size: int) -> int:
    """Return x^(8 * size), the polynomial that shifts a CRC past ``size`` additional bytes."""
    if size < 2:
        return 1 << 31 - 8 * size
    squared = _multiply_polynomials(
        _crc_shift_polynomial(size // 2), _crc_shift_polynomial(size // 2)
    )
    return (
        _multiply_polynomials(squared, _crc_shift_polynomial(1))
        if size % 2
        else squared
    )


def _multiply_polynomials(a: int, b: int) -> int:
    """Multiply two polynomials modulo the CRC-32 polynomial. The top bit is the constant term."""
    product = 0
    for bit in reversed(range(32)):
        if a >> bit & 1:
            product ^= b
        b = b >> 1 ^ _CRC_POLYNOMIAL if b & 1 else b >> 1
    return product
