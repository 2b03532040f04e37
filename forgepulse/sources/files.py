"""Files that tasks write to and read from the folder all executors share."""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

#: Characters that Spark escapes in the names of partition folders.
_ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


@contextlib.contextmanager
def committed(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A file to write that appears under its name only once it is complete.

    A task that is run again writes the same content and replaces the file.
    """
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    temporary = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(temporary, compression=None) as out:
        yield out
    system.move(temporary, f"{path}/{name}")


def partition_folder(key: str, value: object) -> str:
    """The folder of one partition value, named as Spark names and reads it."""
    return f"{key}=" + (_ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", str(value)) if value not in (None, "") else "__HIVE_DEFAULT_PARTITION__")
