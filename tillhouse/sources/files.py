"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    name: str
    path: str
    size: int
    is_folder: bool


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def entries(self, folder: str) -> list[Entry]:
        """List a folder's entries sorted by name, skipping hidden ones as Spark does. Return [] if it is missing."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        statuses = (
            (status.getPath().getName(), status)
            for status in fs.listStatus(hadoop_path)
        )
        return sorted(
            Entry(name, f"{folder}/{name}", status.getLen(), status.isDirectory())
            for name, status in statuses
            if not name.startswith((".", "_"))
        )

    def total_size(self, uris: Iterable[str]) -> int:
        """Return the total bytes of the distinct files from `DataFrame.inputFiles`. Each folder is listed once."""
        paths = set(map(unquote, uris))
        folders = {path.rpartition("/")[0] for path in paths}
        return sum(
            entry.size
            for folder in folders
            for entry in self.entries(folder)
            if entry.path in paths
        )

    def touch(self, path: str, epoch_millis: int) -> None:
        fs, hadoop_path = self._locate(path)
        fs.setTimes(hadoop_path, epoch_millis, -1)

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, path: str, destination: str) -> None:
        """Rename a file or folder. Raises FileExistsError if the destination exists or the rename fails."""
        fs, hadoop_path = self._locate(path)
        if self.exists(destination) or not fs.rename(
            hadoop_path, self._path(destination)
        ):
            raise FileExistsError(destination)

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically. Raises FileExistsError if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)
