"""Opening files of the shared file system from inside a task."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

_LOCATION = re.compile(r"(\w+):(?://([^/]*))?(/.*)")

# Hadoop's names for the schemes that Arrow calls otherwise.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file(location: str) -> pa.NativeFile:
    """Open a file, named in full as Hadoop names it, for reading at any offset."""
    file_system, path = _resolve(location)
    return file_system.open_input_file(path)


def part_name(suffix: str) -> str:
    """The name of this task's file. It is the same for every attempt, so a retry adds no second file."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden draft that takes the file's name once it is whole, so a lost task leaves no half file."""
    file_system, path = _resolve(location)
    draft = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(draft, path)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _LOCATION.fullmatch(location).groups("")
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, root.rstrip("/") + path
