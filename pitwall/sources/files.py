"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString()

    def _at(self, name: str = ""):
        return self._path_class(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the URIs of all paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._at(pattern)) or []
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Fails if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        if self.exists(target) or not self._fs.rename(
            self._at(source), self._at(target)
        ):
            raise FileExistsError(
                f"cannot create {self.uri}/{target}; did another writer do so?"
            )


class TemporaryFolder(Folder):
    """A new, uniquely named folder inside `parent`. Only temporary folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/pitwall-{uuid.uuid4().hex}")
        self.make()

    def remove(self) -> None:
        self._fs.delete(self._at(), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._at())
