"""Read and write small control files on any file system Spark is configured for: local, HDFS or object storage."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for use outside Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_path = HadoopPath(
            self._spark,
            f"{self._path.getParent().toString()}/.draft-{uuid.uuid4().hex}",
        )
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path._path, self._path):
            raise FileExistsError(self._location)

    def add_version(self, text: str) -> None:
        """Write ``text`` to the next sequentially numbered JSON file in this directory."""
        self._version(self._last_version() + 1).create_text(text)

    def latest_version(self) -> str | None:
        """Return the text most recently written by :meth:`add_version`, if any."""
        version = self._last_version()
        return self._version(version).read_text() if version else None

    def _version(self, version: int) -> HadoopPath:
        return self / f"{version:010d}.json"

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        upper = 1
        while self._version(upper).exists():
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            candidates, True, key=lambda version: not self._version(version).exists()
        )

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus((self / pattern)._path) or []


class TemporaryFolder(HadoopPath):
    """A randomly named directory created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def release(self) -> None:
        """Delete the directory immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
