"""Read and write small metadata files on any file system that Spark is configured to access."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory of write-once files on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = (
            self._system.makeQualified(self._to_path(path)).toString().rstrip("/")
        )

    def path_of(self, name: str) -> str:
        """Return the full path of `name`, which may include subdirectories."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._system.exists(self._to_path(self.path_of(name)))

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names in this directory or `subdir`, excluding hidden files."""
        if not self.has(subdir):
            return []
        entries = self._system.listStatus(self._to_path(self.path_of(subdir)))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        if not self._system.mkdirs(self._to_path(self.path_of(name))):
            raise OSError(f"could not make {self.path_of(name)}")

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._system.open(self._to_path(self.path_of(name)))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a new JSON file atomically."""
        self.write_bytes(name, json.dumps(content, default=str).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically, so readers never see partial content."""
        if self.has(name):
            raise FileExistsError(self.path_of(name))
        target_path = self._to_path(self.path_of(name))
        temp_path = self._to_path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, target_path):
            raise OSError(f"could not publish {self.path_of(name)}")
