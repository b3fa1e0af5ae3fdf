"""Hadoop FileSystem operations that Spark's readers and writers do not expose."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def size(self) -> int:
        """The total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with the given name exists."""
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern))
        ]

    def holders(self, pattern: str) -> list[str]:
        """Return the full parent path of each match for a glob pattern."""
        matches = self._files.globStatus(self._at(pattern))
        return [status.getPath().getParent().toString() for status in matches]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of ``names(pattern)``, if any, without fetching the rest from the JVM."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Atomically create a small text file; raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was created by another writer")


class OwnedFolder(Folder):
    """A new, uniquely named folder under ``parent``. Unlike ``Folder``, it can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete the folder."""
        self._files.delete(self._hadoop_path(self.path), True)
