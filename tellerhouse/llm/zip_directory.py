"""Locate ZIP archive members with a few range reads, following the PKWARE APPNOTE specification."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from struct import calcsize, unpack_from
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = zlib.MAX_WBITS | 16

# Record signatures and struct formats. Unused fields are skipped as padding.
_END_MARK, _END = b"PK\x05\x06", "<10xHLLH"
_LOCATOR_MARK, _LOCATOR = b"PK\x06\x07", "<8xQ4x"
_END64_MARK, _END64 = b"PK\x06\x06", "<32xQQQ"
_ENTRY_MARK = b"PK\x01\x02"
_ENTRY = "<8xHH8xLLHHH8xL"
_LOCAL_MARK, _LOCAL = b"PK\x03\x04", "<26xHH"
_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11

_READ_BYTES = 1 << 20


class Member(NamedTuple):
    """An archive member's name, compression method, and the byte range of its data."""

    name: str
    method: int
    offset: int
    size: int


def members(file: pa.NativeFile) -> Iterator[Member]:
    n_entries, size, offset = _locate_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(n_entries):
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _unpack_record(_ENTRY_MARK, _ENTRY, directory, pos)
        if flags & _ENCRYPTED:
            raise ValueError("The ZIP file is encrypted")
        pos += calcsize(_ENTRY)
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        zip64_values = iter(
            _parse_zip64_extra(directory[pos + name_len : pos + name_len + extra_len])
        )
        _, size, header_offset = [
            next(zip64_values, value) if value == _ZIP64_SENTINEL else value
            for value in (uncompressed_size, size, header_offset)
        ]
        pos += name_len + extra_len + comment_len
        # The local header has its own name and extra fields, which may differ in length.
        lengths = _unpack_record(
            _LOCAL_MARK, _LOCAL, file.read_at(calcsize(_LOCAL), header_offset)
        )
        yield Member(
            name, method, header_offset + calcsize(_LOCAL) + sum(lengths), size
        )


def content(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a member's uncompressed bytes in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unsupported ZIP method {member.method}"
        )
    end = member.offset + member.size
    starts = range(member.offset, end, _READ_BYTES)
    chunks = (file.read_at(min(_READ_BYTES, end - start), start) for start in starts)
    return chunks if member.method == STORED else inflate(chunks, RAW_DEFLATE)


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("Compressed data is cut off")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_len = min(
        file.size(), calcsize(_LOCATOR) + calcsize(_END) + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_len, file.size() - tail_len)
    # The archive comment may also contain the signature; the real record's comment ends at EOF.
    pos = max(tail_len - calcsize(_END) + len(_END_MARK), 0)
    while (pos := tail.rfind(_END_MARK, 0, pos)) >= 0:
        n_entries, size, offset, comment_len = unpack_from(_END, tail, pos)
        if pos + calcsize(_END) + comment_len != tail_len:
            continue
        locator_pos = pos - calcsize(_LOCATOR)
        if locator_pos < 0 or not tail.startswith(_LOCATOR_MARK, locator_pos):
            return n_entries, size, offset
        (end64_offset,) = unpack_from(_LOCATOR, tail, locator_pos)
        return _unpack_record(
            _END64_MARK, _END64, file.read_at(calcsize(_END64), end64_offset)
        )
    raise ValueError("The file has no ZIP directory")


def _parse_zip64_extra(extra: bytes) -> tuple[int, ...]:
    pos = 0
    while pos + 4 <= len(extra):
        field_id, size = unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            return unpack_from(f"<{size // 8}Q", extra, pos + 4)
        pos += 4 + size
    return ()


def _unpack_record(
    signature: bytes, fmt: str, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if not data.startswith(signature, offset) or len(data) < offset + calcsize(fmt):
        raise ValueError("The ZIP directory is damaged")
    return unpack_from(fmt, data, offset)
