"""Atomic file writes from Python tasks, safe under task retries."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


@contextmanager
def whole_file(path: str) -> Iterator[BinaryIO]:
    """Yield a stream to a hidden temporary file that is renamed to `path` only after the write succeeds."""
    filesystem, target_path = _resolve(path)
    folder, _, name = target_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, target_path)
