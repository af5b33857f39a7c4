"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import accumulate
from typing import IO
from urllib.parse import quote
from uuid import uuid4

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


class Folder:
    """A folder accessed through the same Hadoop FileSystem that Spark uses."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._folder = self._fs.makeQualified(raw_path)
        self.path: str = self._folder.toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or ``[]`` if the folder doesn't exist."""
        statuses = self._fs.globStatus(self._hadoop_path(self._folder, pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def files(self, suffix: str) -> dict[str, int]:
        """Map file name to size for files whose lowercased name ends in ``suffix``, in name order.

        Unlike Spark's own listing, this includes empty files and names that start with _ or a dot.
        """
        entries = (
            (status.getPath().getName(), status)
            for status in self._fs.listStatus(self._folder)
        )
        matches = (
            (name, status) for name, status in entries if name.lower().endswith(suffix)
        )
        return dict(
            sorted(
                (name, status.getLen()) for name, status in matches if status.isFile()
            )
        )

    def move_to(self, path: str) -> None:
        """Move the folder, if it exists, to ``path``. The destination must not already exist."""
        target = self._hadoop_path(path)
        if self._fs.exists(self._folder):
            self._fs.mkdirs(target.getParent())
            if self._fs.exists(target) or not self._fs.rename(self._folder, target):
                raise OSError(f"could not move {self.path} to {path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._hadoop_path(self._folder, f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._hadoop_path(self._folder, name)):
            raise OSError(f"could not publish {self.path}/{name}")


class TemporaryFolder(Folder):
    """A newly created folder with a random name. Only this folder type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/tillhouse-scratch-{uuid4().hex}")
        self._fs.mkdirs(self._folder)

    def remove(self) -> None:
        self._fs.delete(self._folder, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._folder)


def total_size_exceeds(
    spark: SparkSession, uris: Iterable[str], max_bytes: int
) -> bool:
    """Return whether the total file size exceeds ``max_bytes``, stopping as soon as it does."""
    conf = spark._jsc.hadoopConfiguration()
    uri_class = getattr(spark._jvm, "java.net.URI")
    paths = (getattr(spark._jvm, _HADOOP_PATH_CLASS)(uri_class(uri)) for uri in uris)
    sizes = (path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)
    return any(total > max_bytes for total in accumulate(sizes, initial=0))


@contextmanager
def task_output(path: str) -> Iterator[IO[bytes]]:
    """Write a file atomically from inside a task. ``path`` must include a URI scheme.

    The file is renamed into place only once it is complete, so a retried or speculative task
    replaces it in full, and a lost executor leaves behind only a hidden temporary file.
    """
    fs, final_path = _locate(path)
    folder = posixpath.dirname(final_path)
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, final_path)


def open_input_file(path: str) -> NativeFile:
    """Open a file for range reads from inside a task. ``path`` must include a URI scheme."""
    fs, file_path = _locate(path)
    return fs.open_input_file(file_path)


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
