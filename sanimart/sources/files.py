"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class TemporaryFolder(NamedTuple):
    path: str
    discard: Callable[[], object]


class HadoopFiles:
    """List folders and read or write small text files using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def from_uri(self, uri: str) -> str:
        """Convert a percent-encoded URI, as Spark reports for input files, to a qualified path."""
        return self.qualified(self._path(self._jvm.java.net.URI(uri)).toString())

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        entries = fs.listStatus(
            hadoop_path, self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new text file, raising `FileExistsError` if the path already exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def temporary_folder(self, parent: str, prefix: str) -> TemporaryFolder:
        """Create a temporary folder that is deleted on `discard()` or when the application exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return TemporaryFolder(path, discard=lambda: fs.delete(hadoop_path, True))
