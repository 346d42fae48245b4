"""Helpers for folders and small text files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder at any path Spark supports: local, ``hdfs://``, ``s3a://`` and so on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI for use by non-Spark libraries."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def is_mounted(self) -> bool:
        """Return whether the folder is on an OS-mounted file system, local or shared."""
        return self._fs.getUri().getScheme() == "file"

    def names(self, pattern: str) -> list[str]:
        """List the entry names matching a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._entry(name)) or not self._fs.rename(
            temp_path, self._entry(name)
        ):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.path_of(name))

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def _matches(self, pattern: str):
        matches = self._fs.globStatus(self._entry(pattern))
        return [] if matches is None else matches


class ManagedFolder(Folder):
    """A uniquely named folder. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)

    def remove_on_exit(self) -> None:
        self._fs.mkdirs(self._hadoop_path(self.path))
        self._fs.deleteOnExit(self._hadoop_path(self.path))
