"""Executor-side file I/O for formats that Spark has no writer for.

Paths are absolute paths or URIs, as returned by ``storage.create_directory``, on any file system
that PyArrow supports.
"""

import sys
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WRITE_BUFFER_BYTES = 1 << 16


class AtomicFileWriter:
    """Context manager that writes to a temporary file and renames it to ``path`` on success.

    A failed task leaves at most a hidden file, and task retries are idempotent. When writing many
    files, resolve the file system once and pass it as ``files``, with a ``path`` on that file system.
    """

    def __init__(self, path: str, files: fs.FileSystem | None = None) -> None:
        self._files, self._path = (
            (files, path) if files else fs.FileSystem.from_uri(path)
        )
        self._draft = f"{self._path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"

    def __enter__(self) -> pa.NativeFile:
        self._files.create_dir(self._path.rpartition("/")[0])
        self._stream = self._files.open_output_stream(
            self._draft, None, WRITE_BUFFER_BYTES
        )
        return self._stream

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._stream.close()
        if exc_type is None:
            self._files.move(self._draft, self._path)


def write_file(
    path: str, chunks: Iterable[bytes], files: fs.FileSystem | None = None
) -> None:
    """Write byte chunks to a file using ``AtomicFileWriter``."""
    with AtomicFileWriter(path, files) as stream:
        for chunk in chunks:
            stream.write(chunk)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access: memory-mapped if locally mounted, otherwise fetched on demand."""
    filesystem, file_path = fs.FileSystem.from_uri(path)
    return (
        pa.memory_map(file_path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(file_path)
    )
