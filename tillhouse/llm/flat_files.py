"""Files of bare little-endian numbers, written and read inside tasks."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    mounted = re.sub(r"^file:(//)?", "", path)
    return (
        (fs.LocalFileSystem(), mounted)
        if mounted.startswith("/")
        else fs.FileSystem.from_uri(path)
    )


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """A stream whose content appears under ``path`` only once it is whole, so that a task can be run again."""
    files, target = _resolve_filesystem(path)
    folder = target.rpartition("/")[0]
    files.create_dir(folder)
    pending = f"{folder}/_pending-{uuid.uuid4().hex}"
    stream = files.open_output_stream(pending)
    try:
        with stream:
            yield stream
    except BaseException:
        files.delete_file(pending)
        raise
    files.move(pending, target)


def read_numbers(path: str, dtype: str, start: int, count: int) -> np.ndarray:
    """``count`` numbers from number ``start`` on: memory-mapped from a mounted folder, else by a ranged read."""
    files, source = _resolve_filesystem(path)
    width = np.dtype(dtype).itemsize
    if count and isinstance(files, fs.LocalFileSystem):
        return np.memmap(source, dtype, "r", start * width, count)
    with files.open_input_file(source) as stream:
        return np.frombuffer(stream.read_at(count * width, start * width), dtype, count)
