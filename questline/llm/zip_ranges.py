"""ZIP archives read by byte ranges: the directory first, then parts of members that are stored as they are.

Nothing is extracted. Archives and members beyond 4 GB use the ZIP64 records.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from dataclasses import dataclass

ReadRange = Callable[[int, int], bytes]  # offset, length

END = struct.Struct("<4sHHHHIIH")
END64_PLACE = struct.Struct("<4sIQI")
END64 = struct.Struct("<4sQHHIIQQQQ")
ENTRY = struct.Struct("<4sHHHHHHIIIHHHHHII")
LOCAL = struct.Struct("<4sHHHHHIIIHH")
WIDE16, WIDE32, ZIP64_FIELD = 0xFFFF, 0xFFFFFFFF, 1
STORED = 0


@dataclass(frozen=True)
class Member:
    """A member as the central directory lists it."""

    name: str
    method: int
    size: int
    header_at: int


def _directory_place(read: ReadRange, size: int) -> tuple[int, int]:
    """Offset and length of the central directory."""
    tail_at = max(0, size - END.size - WIDE16)
    tail = read(tail_at, size - tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0 or at + END.size > len(tail):
        raise ValueError("no end of central directory: not a ZIP archive, or cut short")
    *_, entries, length, offset, _ = END.unpack_from(tail, at)
    if entries == WIDE16 or WIDE32 in (length, offset):
        signature, _, place, _ = END64_PLACE.unpack(read(tail_at + at - END64_PLACE.size, END64_PLACE.size))
        if signature != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        *_, length, offset = END64.unpack(read(place, END64.size))
    return offset, length


def _wide_values(extra: bytes, wanted: int) -> list[int]:
    """The 64-bit values of the ZIP64 extra field, in place of fields that overflowed."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == ZIP64_FIELD:
            return list(struct.unpack_from(f"<{wanted}Q", extra, at + 4))
        at += 4 + length
    raise ValueError("a member lacks its ZIP64 sizes")


def members(read: ReadRange, size: int) -> dict[str, Member]:
    """All members of an archive of ``size`` bytes, by name."""
    offset, length = _directory_place(read, size)
    directory, at, out = read(offset, length), 0, {}
    while at < length:
        fields = ENTRY.unpack_from(directory, at)
        if fields[0] != b"PK\x01\x02":
            raise ValueError("the central directory is damaged")
        flags, method, packed, whole = fields[3], fields[4], fields[8], fields[9]
        name_length, extra_length, note_length, header_at = *fields[10:13], fields[16]
        name_at = at + ENTRY.size
        extra_at = name_at + name_length
        # The extra field has only those of the three values that did not fit, in this order.
        values = {"whole": whole, "packed": packed, "header_at": header_at}
        overflowed = [k for k, v in values.items() if v == WIDE32]
        if overflowed:
            values |= zip(overflowed, _wide_values(directory[extra_at:extra_at + extra_length], len(overflowed)))
        name = directory[name_at:extra_at].decode("utf-8" if flags & 0x800 else "cp437")
        out[name] = Member(name, method, values["packed"], values["header_at"])
        at = extra_at + extra_length + note_length
    return out


def content_place(read: ReadRange, member: Member) -> int:
    """Where a stored member's bytes begin in the archive."""
    if member.method != STORED:
        raise ValueError(f"{member.name} is compressed in the archive, so its parts cannot be read alone")
    *_, name_length, extra_length = LOCAL.unpack(read(member.header_at, LOCAL.size))
    return member.header_at + LOCAL.size + name_length + extra_length
