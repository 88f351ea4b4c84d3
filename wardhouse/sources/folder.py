"""Small-file I/O on any file system that Spark can read: HDFS, an object store or local disk."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_publish_lock = threading.Lock()


def _path_suffix(status, pattern: str) -> str:
    """Return the trailing components of a matched file's path, as many as ``pattern`` has."""
    return "/".join(status.getPath().toString().split("/")[-pattern.count("/") - 1 :])


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop file system. ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _open(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this path."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def absolute(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def create_temporary(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion when the application exits."""
        fs, path = self._open()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    @contextmanager
    def for_a_while(self) -> Iterator[Folder]:
        """Create this folder, which must not exist, and delete it when the block exits."""
        self.create_temporary()
        try:
            yield self
        finally:
            fs, path = self._open()
            fs.delete(path, True)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [_path_suffix(status, pattern) for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last result of ``matches``, if any, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return _path_suffix(statuses[-1], pattern) if statuses else None

    def _glob(self, pattern: str):
        fs, path = (self / pattern)._open()
        return fs.globStatus(path) or []

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a hidden temp file. Raise ``FileExistsError`` if it already exists."""
        fs, target_path = (self / name)._open()
        _, temp_path = (self / f".draft-{uuid.uuid4().hex}")._open()
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        # HDFS rejects a rename onto an existing file, but local disk overwrites it, so check and rename under a lock.
        with _publish_lock:
            if fs.exists(target_path) or not fs.rename(temp_path, target_path):
                raise FileExistsError((self / name).path)
