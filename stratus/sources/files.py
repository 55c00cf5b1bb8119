"""Writing files from within tasks to any storage that the cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path within it; Spark writes local files as ``file:/...``."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@contextmanager
def finished_file(path: str) -> Iterator:
    """Write a file that appears under its name only when it is complete.

    A task that is lost leaves at most a file whose name starts with ``_``, which Spark
    ignores; the task that repeats it writes the whole file again.
    """
    system, path = located(path)
    parent, _, name = path.rpartition("/")
    system.create_dir(parent)
    started = f"{parent}/_{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(started, compression=None) as out:
        yield out
    system.move(started, path)
