"""Finding the members of a ZIP package by reading its directory only."""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

import pyarrow.fs as pafs

#: Signatures of the end record, the ZIP64 locator and end record, and a directory entry.
END, END64_LOCATOR, END64, ENTRY = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02"


class Member(NamedTuple):
    """A member's name, compression method (0: stored), and where its data lies."""

    name: str
    method: int
    offset: int
    size: int


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


def _sizes64(extra: bytes, size: int, stored: int, offset: int) -> tuple[int, int]:
    """Replace sizes and offsets of all ones by those of the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        tag, length = struct.unpack_from("<HH", extra, at)
        if tag == 1:
            values = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            if size == 0xFFFFFFFF:
                next(values)
            stored = next(values) if stored == 0xFFFFFFFF else stored
            offset = next(values) if offset == 0xFFFFFFFF else offset
        at += 4 + length
    return stored, offset


def members(file: BinaryIO, length: int) -> list[Member]:
    """All members of the ZIP package ``file`` of ``length`` bytes, in directory order.

    Reads the end of the file, the directory and each member's local header. Raises
    ``ValueError`` if there is no ZIP directory.
    """
    tail_at = max(0, length - 65557)
    file.seek(tail_at)
    tail = file.read(length - tail_at)
    end = tail.rfind(END)
    if end < 0 or len(tail) < end + 22:
        raise ValueError("no ZIP directory found")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == END64_LOCATOR:
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        record = file.read(56)
        if record[:4] != END64:
            raise ValueError("the ZIP64 locator points to no end record")
        count, size, start = struct.unpack_from("<QQQ", record, 32)
    file.seek(start)
    directory, at, found = file.read(size), 0, []
    for _ in range(count):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("damaged ZIP directory")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        stored, size, name_len, extra_len, comment_len = struct.unpack_from("<IIHHH", directory, at + 20)
        name = directory[at + 46 : at + 46 + name_len]
        extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
        stored, header = _sizes64(extra, size, stored, struct.unpack_from("<I", directory, at + 42)[0])
        file.seek(header + 26)
        local_name, local_extra = struct.unpack("<HH", file.read(4))
        text = name.decode("utf-8" if flags & 0x800 else "cp437")
        found.append(Member(text, method, header + 30 + local_name + local_extra, stored))
        at += 46 + name_len + extra_len + comment_len
    return found
