"""Manage small metadata files on any file system Spark writes to (local, HDFS or object store)."""

import json
import uuid
from collections.abc import Collection
from typing import Any, ClassVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str) -> JavaObject:
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the folder itself if no name is given."""
        return self._fs.exists(self._child(name))

    def address(self, name: str = "") -> str:
        """Return the fully qualified URI of the named entry or of the folder itself."""
        return self._fs.makeQualified(self._child(name)).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to the folder."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read_json(self, name: str) -> Any:
        """Read a small JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file in place, overwriting any existing file."""
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON file in place, overwriting any existing file."""
        self.write_bytes(name, json.dumps(value).encode())

    def add_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"draft-{uuid.uuid4().hex}"
        self.write_json(temp_name, value)
        if self.exists(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def subfolder(self, name: str) -> str:
        """Return the fully qualified URI of a subfolder, creating it if needed."""
        self._fs.mkdirs(self._child(name))
        return self.address(name)

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        subfolder = self.subfolder(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.deleteOnExit(self._to_path(subfolder))
        return subfolder


class OwnedEntries:
    """Tracks the entries this process created in a folder, scoped by namespace.

    Only tracked entries are deleted, never the folder itself or entries from earlier processes.
    """

    _by_place: ClassVar[dict[tuple[str, str], dict[str, bool]]] = {}

    def __init__(self, folder: Folder, namespace: str):
        self._folder = folder
        self._is_shared = self._by_place.setdefault((folder.address(), namespace), {})

    def __contains__(self, name: str) -> bool:
        return name in self._is_shared

    def add(self, *names: str, shared: bool = False) -> None:
        """Register entries created by this process. A ``shared`` folder may have other writers."""
        self._is_shared.update(dict.fromkeys(names, shared))

    def retire(self, keep: Collection[str]) -> None:
        """Delete tracked entries, except those in ``keep`` and non-empty shared folders."""
        for name in sorted(self._is_shared.keys() - keep, reverse=True):
            if not (self._is_shared.pop(name) and self._folder.find(f"{name}/*")):
                self._folder._fs.delete(self._folder._child(name), True)
