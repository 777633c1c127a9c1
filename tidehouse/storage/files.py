"""Minimal file operations for table storage on any Hadoop-compatible file system."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def publish_as(self, target: "Location") -> None:
        """Atomically rename a fully written file or directory to `target`."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {target.path}: is another writer running?"
            )

    def read_json(self) -> dict:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Atomically write `content` as JSON. The file must not already exist."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.publish_as(self)


class ScratchFolder(Location):
    """A new, uniquely named temporary directory under `parent`. The library deletes nothing else."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tidehouse-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
