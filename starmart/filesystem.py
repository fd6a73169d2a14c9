"""File utilities for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def format_sequence_filename(number: int, suffix: str) -> str:
    """Format a file name for a contiguous 1-based sequence, zero-padded to sort numerically."""
    return f"{number:09d}{suffix}"


class FileSystem:
    """Wrapper around the Hadoop file system for `root`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, skipping those Spark ignores. A missing directory yields []."""
        names = (status.getPath().getName() for status in self._statuses(directory))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def extent(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for a path."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def newest_number(self, directory: str, suffix: str) -> int:
        """Return the highest file sequence number, or 0, using binary search to avoid a listing."""
        latest, step = 0, 1
        while self.exists(
            f"{directory}/{format_sequence_filename(latest + step, suffix)}"
        ):
            latest, step = latest + step, step * 2
        while step := step // 2:
            latest += step * self.exists(
                f"{directory}/{format_sequence_filename(latest + step, suffix)}"
            )
        return latest

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, directory: str, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_path = f"{directory}/_{uuid.uuid4().hex}.tmp"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, f"{directory}/{name}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise FileExistsError(target)

    def _statuses(self, directory: str) -> list[JavaObject]:
        path = self._path(directory)
        return list(self._fs.listStatus(path)) if self._fs.exists(path) else []
