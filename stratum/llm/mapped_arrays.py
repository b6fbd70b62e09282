"""Files of named arrays that tasks write to a shared folder and other tasks map into memory.

A file starts with the length of its description (8 bytes) and the description itself: a JSON list of name,
type, length and place of each array.  Places are counted from the end of the description, in steps of 8 bytes.
"""

from __future__ import annotations

import json
import mmap
import os
import tempfile
import uuid
from urllib.parse import urlparse

import numpy as np


def _local(uri: str) -> str | None:
    """The path of ``uri`` if it is on a mounted file system."""
    parts = urlparse(uri)
    return parts.path if parts.scheme in ("", "file") else None


def _padded(raw: bytes) -> bytes:
    return raw + b" " * (-len(raw) % 8)


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write under a temporary name and rename, so that a repeated task does no harm."""
    parts = [_padded(a.tobytes()) for a in arrays.values()]
    places = np.cumsum([0, *map(len, parts)]).tolist()
    about = _padded(json.dumps([(name, a.dtype.str, len(a), place) for (name, a), place in
                                zip(arrays.items(), places, strict=False)]).encode())
    parts = [len(about).to_bytes(8, "little"), about, *parts]
    draft = f"{uri}.{uuid.uuid4().hex}"
    path = _local(uri)
    if path:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(_local(draft), "wb") as out:
            out.writelines(parts)
        os.replace(_local(draft), path)
        return
    from pyarrow.fs import FileSystem

    files, name = FileSystem.from_uri(draft)
    with files.open_output_stream(name) as out:
        for part in parts:
            out.write(part)
    files.move(name, FileSystem.from_uri(uri)[1])


class MappedArrays(dict):
    """The arrays of a mapped file by name; the file need not stay open."""

    def __init__(self, descriptor: int):
        self._map = mmap.mmap(descriptor, 0, access=mmap.ACCESS_READ, trackfd=False)
        start = 8 + int.from_bytes(self._map[:8], "little")
        super().__init__((name, np.frombuffer(self._map, kind, size, start + place))
                         for name, kind, size, place in json.loads(self._map[8:start]))

    def release(self) -> None:
        """Give back the memory of pages read so far; they are mapped again when they are needed."""
        self._map.madvise(mmap.MADV_DONTNEED)


def map_arrays(uri: str) -> MappedArrays:
    """Map a file read-only.

    From a store that cannot be mapped, the file is first copied to an unnamed local one, which vanishes with
    the process.
    """
    path = _local(uri)
    if path:
        with open(path, "rb") as source:
            return MappedArrays(source.fileno())
    from pyarrow.fs import FileSystem

    files, name = FileSystem.from_uri(uri)
    with tempfile.TemporaryFile() as copy, files.open_input_stream(name) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return MappedArrays(copy.fileno())
