"""Binary files that tasks write to and read from shared storage.

A task gives each file a fresh name and returns that name as a row. Only the
rows of tasks that ended well are ever read, so a file that a lost executor
or a second attempt left behind is simply never opened.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs


def write_new(folder: str, suffix: str, pieces: Iterable[bytes]) -> str:
    """Write the pieces to a new file in ``folder`` (a path or URI) and return the file's name."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = f"part-{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{root}/{name}") as out:
        for piece in pieces:
            out.write(piece)
    return name


def read_blocks(folder: str, name: str, size: int = 1 << 20) -> Iterator[bytes]:
    """The file's bytes in order, a block at a time."""
    system, root = fs.FileSystem.from_uri(folder)
    with system.open_input_stream(f"{root}/{name}") as source:
        while block := source.read(size):
            yield block


def open_for_seeking(folder: str, name: str) -> pa.NativeFile:
    """The file, opened to read any part of it."""
    system, root = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{root}/{name}")
