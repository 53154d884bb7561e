"""Small-file I/O on any file system available to the Spark session (HDFS, S3, local, ...)."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class StorageDirectory:
    """A directory on shared storage, with the same path resolution as Spark's readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for non-Spark clients."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def names(self) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def find(self, pattern: str) -> Iterator[str]:
        """Recursively yield paths whose basename matches a glob pattern."""
        parent_glob = ""
        while self._files.globStatus(self._entry(f"{parent_glob}*")):
            matches = self._files.globStatus(self._entry(parent_glob + pattern))
            yield from (match.getPath().toString() for match in matches)
            parent_glob += "*/"

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)


class UniqueDirectory(StorageDirectory):
    """A uniquely named directory, isolated from other writers."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


class TempDirectory(UniqueDirectory):
    """A temporary directory, deleted on ``discard()`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent, "strongroom")
        self.create()
        self._files.deleteOnExit(self._location)
