"""Manage small metadata files on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # Use an absolute path, because the catalog would resolve a relative one against its warehouse directory.
        self.path = self._fs.makeQualified(root).toString()

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._resolve(name))

    def names(self, subdir: str = "", hidden: bool = False) -> list[str]:
        """List the sorted entries of ``subdir`` (empty if it is missing). Set ``hidden`` to include hidden entries."""
        if not self.exists(subdir):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._resolve(subdir))
        )
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        target_path = self._resolve(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, so that all its files appear under the new name at once."""
        target_path = self._resolve(new_name)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._resolve(name), target_path):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def remove_if_empty(self, name: str) -> None:
        """Remove a directory if it has no entries, including hidden ones."""
        if self.exists(name) and not len(self._fs.listStatus(self._resolve(name))):
            self._fs.delete(self._resolve(name), False)

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield the path of a new temporary subdirectory, and delete it recursively on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._resolve(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._resolve(name), True)
