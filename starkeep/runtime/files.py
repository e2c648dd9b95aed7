"""Directory listing and marker file utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = path.getFileSystem(self._settings)
        self.location: str = self._fs.makeQualified(path).toString()

    def path(self, name: str) -> str:
        """Resolve `name` against this directory. Fully qualified URIs are returned unchanged."""
        if ":/" in name:
            return name
        return f"{self.location}/{name}" if name else self.location

    def exists(self, name: str = "") -> bool:
        """Return whether the path exists. A fully qualified URI may point to another file system."""
        path = self._at(name)
        return path.getFileSystem(self._settings).exists(path)

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of this directory or a subdirectory, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        entries = self._fs.listStatus(self._at(name))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def count(self, name: str = "") -> int:
        """Count entries without fetching their names. Return 0 if the directory is missing."""
        return len(self._fs.listStatus(self._at(name))) if self.exists(name) else 0

    def size(self, name: str = "") -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. Never overwrite an existing file."""
        temp_path = self._at(f"_pending-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.path(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file and set its modification time to the current time."""
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")
        self._fs.setTimes(self._at(new_name), time.time_ns() // 1_000_000, -1)

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Callers must only pass paths they generated and wrote themselves."""
        if not self.path(name).startswith(f"{self.location}/"):
            raise ValueError(f"{name!r} is not inside {self.location}")
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._path_class(self.path(name))
