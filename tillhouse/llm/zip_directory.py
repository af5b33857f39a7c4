"""List the members of a ZIP or ZIP64 file using a few range reads."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

from pyarrow import NativeFile

STORED, DEFLATED = 0, 8

# Signature and struct format of each ZIP record. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", "<6xHIIH"
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<4xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<28xQQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"
_ZIP64_FIELD = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_ENCRYPTED = 0x0001
_UTF8_NAME = 0x0800
_MAX_COMMENT_LENGTH = 0xFFFF

_RecordFormat = tuple[bytes, str]


class Member(NamedTuple):
    """A ZIP member whose stored or compressed data spans ``size`` bytes from offset ``start``."""

    name: str
    method: int
    start: int
    size: int


def read_members(file: NativeFile) -> Iterator[Member]:
    """Yield each central directory entry. Raises ``ValueError`` if corrupt or encrypted."""
    member_count, directory_size, directory_offset = _find_central_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    pos = 0
    for _ in range(member_count):
        flags, method, size, uncompressed_size, *lengths, header_offset = _unpack(
            _CENTRAL_HEADER, directory, pos
        )
        name_pos = pos + _record_size(_CENTRAL_HEADER)
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, size, header_offset = _apply_zip64_extra(
            extra, uncompressed_size, size, header_offset
        )
        # The local header has its own name and extra fields, which may differ in length.
        local_lengths = _unpack(
            _LOCAL_HEADER, file.read_at(_record_size(_LOCAL_HEADER), header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + _record_size(_LOCAL_HEADER) + sum(local_lengths),
            size,
        )


def _find_central_directory(file: NativeFile) -> tuple[int, ...]:
    """Return the member count, size and offset of the central directory."""
    tail_size = min(
        file.size(),
        _record_size(_ZIP64_EOCD_LOCATOR) + _record_size(_EOCD) + _MAX_COMMENT_LENGTH,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in a comment. The real EOCD record's comment ends at EOF.
    pos = max(tail_size - struct.calcsize(_EOCD[1]), 0)
    while (pos := tail.rfind(_EOCD[0], 0, pos)) >= 0:
        *directory_fields, comment_length = _unpack(_EOCD, tail, pos)
        if pos + _record_size(_EOCD) + comment_length == tail_size:
            locator_pos = pos - _record_size(_ZIP64_EOCD_LOCATOR)
            if locator_pos < 0 or not tail.startswith(
                _ZIP64_EOCD_LOCATOR[0], locator_pos
            ):
                return tuple(directory_fields)
            (offset,) = _unpack(_ZIP64_EOCD_LOCATOR, tail, locator_pos)
            return _unpack(_ZIP64_EOCD, file.read_at(_record_size(_ZIP64_EOCD), offset))
    raise ValueError("there is no end of a central directory")


def _apply_zip64_extra(extra: bytes, *values: int) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    if _SEE_ZIP64 not in values:
        return list(values)
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_FIELD and min(length, len(extra) - 4) >= 8 * values.count(
            _SEE_ZIP64
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + length :]
    raise ValueError("a ZIP64 extra field is missing")


def _record_size(record_format: _RecordFormat) -> int:
    return len(record_format[0]) + struct.calcsize(record_format[1])


def _unpack(
    record_format: _RecordFormat, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, struct_format = record_format
    if not data.startswith(signature, offset) or len(data) < offset + _record_size(
        record_format
    ):
        raise ValueError("a ZIP record is damaged")
    return struct.unpack_from(struct_format, data, offset + len(signature))
