"""File utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(folder: str, *parts: str) -> str:
    return "/".join((str(folder).rstrip("/"), *parts))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or directory on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._name = str(path)
        self._path = self._to_path(self._name)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def full_name(self) -> str:
        """The normalized, fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_complete_table(self) -> bool:
        """Return True for a single file or a directory with a ``_SUCCESS`` marker."""
        return (
            self._fs.exists(self._path.suffix(f"/{SUCCESS_MARKER}")) or self.is_file()
        )

    def has_data(self) -> bool:
        """Return True for a single file or a directory with at least one non-hidden entry."""
        return self.is_file() or bool(self.glob("[^_.]*"))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match ``pattern``."""
        statuses = (
            self._fs.globStatus(self._to_path(join(escape_glob(self._name), pattern)))
            or []
        )
        return sorted(status.getPath().toString() for status in statuses)

    def data_files(self) -> dict[str, int]:
        """Return the URI and size in bytes of each non-hidden file in this directory, oldest first."""
        statuses = (
            self._fs.globStatus(self._to_path(join(escape_glob(self._name), "[^_.]*")))
            or []
        )
        oldest_first = sorted(statuses, key=lambda status: status.getModificationTime())
        return {
            status.getPath().toUri().toString(): status.getLen()
            for status in oldest_first
            if status.isFile()
        }

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self._name)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write this file atomically by renaming a temporary file. It must not already exist."""
        temp_path = self._to_path(self._path.getParent(), f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._name)

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created in this run."""
        self._fs.delete(self._path, True)
