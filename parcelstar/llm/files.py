"""Files that tasks write to and map from the shared folder, whatever store it is in."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem, LocalFileSystem


def _place(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.removeprefix("file:") if uri.startswith("file:/") and "//" not in uri else uri)


@contextmanager
def new_file(uri: str) -> Iterator[NativeFile]:
    """A stream to a file that gets its name only once complete, so a repeated task replaces it."""
    store, path = _place(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path + ".part", compression=None) as out:
        yield out
    store.move(path + ".part", path)


def write_file(uri: str, parts: Iterable[bytes]) -> None:
    """Write a file whole or not at all."""
    with new_file(uri) as out:
        for part in parts:
            out.write(part)


def open_file(uri: str):
    """A seekable stream of a file in the shared folder."""
    store, path = _place(uri)
    return store.open_input_file(path)


def map_file(uri: str) -> np.ndarray:
    """The bytes of a file, memory-mapped.

    A file on a mounted share is mapped in place.  One in an object store is
    first copied to an unnamed local file, which vanishes with its last user.
    """
    store, path = _place(uri)
    if isinstance(store, LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    with store.open_input_file(path) as source, tempfile.TemporaryFile() as local:
        shutil.copyfileobj(source, local)
        local.flush()
        return np.memmap(local, np.uint8, "r")
