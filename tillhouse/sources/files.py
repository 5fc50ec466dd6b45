"""Read and write small metadata files through the Hadoop FileSystem API."""

import json
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _at(self, name: str) -> Any:
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists in the directory. Without a name, check the directory itself."""
        return self._files.exists(self._at(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read(self, name: str) -> bytes:
        """Read a file as bytes."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        return json.loads(self.read(name))

    def create_json(self, name: str, value: Any) -> bool:
        """Serialize ``value`` as JSON and write it with ``create``."""
        return self.create(name, json.dumps(value, default=str).encode())

    def create(self, name: str, content: bytes) -> bool:
        """Create a file atomically via a rename. If it already exists, leave it unchanged and return False."""
        target_path = self._at(name)
        temp_path = self._at(f"_pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        self._files.delete(temp_path, False)
        return False


class StagingFolder(Folder):
    """A uniquely named staging directory under ``parent``. The only kind of ``Folder`` that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._at(""), True)


class Journal:
    """An append-only log with one immutable JSON file per entry. Sequence numbers start at 1."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._seen = 0

    def last_number(self) -> int:
        """Return the latest sequence number, or 0. The directory listing is skipped once a number is cached."""
        if not self._seen and (latest_file := self._folder.last_match("[0-9]*.json")):
            self._seen = int(latest_file.removesuffix(".json"))
        while self._folder.exists(f"{self._seen + 1:012d}.json"):
            self._seen += 1
        return self._seen

    def read(self, seq: int) -> Any:
        """Read the entry with the given sequence number."""
        return self._folder.read_json(f"{seq:012d}.json")

    def write(self, seq: int, entry: Any) -> bool:
        """Write an entry. Return False if the sequence number is already in use."""
        return self._folder.create_json(f"{seq:012d}.json", entry)


def plain_path(uri: str) -> str:
    """Normalize a file URI reported by Spark to the path format used by ``Folder`` and Spark's readers."""
    return unquote(uri).replace(":///", ":/", 1)
