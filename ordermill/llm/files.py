"""Files that tasks write and read themselves, on any file system that pyarrow can open."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import IO

from pyarrow import fs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


@contextmanager
def written(path: str) -> Iterator[IO[bytes]]:
    """A file to write that appears under ``path`` when it is complete, so an attempt that is
    lost or repeated leaves no part of a file there."""
    system, target = _open(path)
    folder, name = target.rsplit("/", 1)
    system.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as out:
        yield out
    system.move(unfinished, target)


def stream(path: str) -> IO[bytes]:
    """A file to read from front to back."""
    system, target = _open(path)
    return system.open_input_stream(target, compression=None)


def seekable(path: str) -> IO[bytes]:
    """A file to read anywhere."""
    system, target = _open(path)
    return system.open_input_file(target)
