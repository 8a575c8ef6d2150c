"""File operations for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._placed: list[str] = []

    def qualify(self, path: str) -> str:
        """Return `path` as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.rename(temp_path, path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted on application exit; fail if it already exists."""
        self._system.deleteOnExit(self._make_new(path))

    @contextmanager
    def new_folder(self, path: str) -> Iterator[str]:
        """Create a directory that is deleted on context exit; fail if it already exists."""
        temp_dir = self._make_new(path)
        try:
            yield path
        finally:
            self._system.delete(temp_dir, True)

    def empty_folder(self, path: str) -> None:
        """Delete a directory's contents. It must be under a path this instance renamed into place."""
        if not any(path.startswith(f"{owned_path}/") for owned_path in self._placed):
            raise PermissionError(f"{path} was not written by this process")
        self._system.delete(self._path(path), True)
        self.make_folder(path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory; fail if `target` already exists."""
        if self._system.exists(self._path(target)):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")
        self._placed.append(target)

    def _make_new(self, path: str) -> object:
        directory = self._path(path)
        if self._system.exists(directory):
            raise FileExistsError(path)
        self._system.mkdirs(directory)
        return directory
