"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import time
from collections.abc import Iterable, Iterator
from copy import copy
from datetime import timedelta
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

# Some file systems overwrite the target on rename. This lock prevents races within a process only.
_RENAME_LOCK = Lock()

# Parquet readers ignore names with these prefixes.
HIDDEN_FILE_PREFIXES = ("_", ".")


class Folder:
    """A folder at a path or URI. Credentials come from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def subfolder(self, name: str) -> "Folder":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def age(self, name: str) -> timedelta | None:
        """Return the time since a file was last modified, or None if it does not exist."""
        statuses = self._fs.globStatus(self._child(name))
        return (
            timedelta(0, time.time() - statuses[0].getModificationTime() / 1000)
            if statuses
            else None
        )

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def entries(self) -> list[str]:
        """List the files and subfolders visible to a Parquet reader."""
        return [
            name for name in self.glob("*") if not name.startswith(HIDDEN_FILE_PREFIXES)
        ]

    def files_in(self, name: str) -> Iterator[str]:
        """Recursively yield the names of the files in a subfolder."""
        for status in self._fs.globStatus(self._child(f"{name}/*")) or []:
            entry = status.getPath().getName()
            yield from (
                self.files_in(f"{name}/{entry}") if status.isDirectory() else [entry]
            )

    def move(self, names: Iterable[str], target: "Folder") -> None:
        """Move paths into `target`, skipping missing ones and merging existing subfolders."""
        target.make()
        for name in filter(self.exists, names):
            if target.exists(name):
                self.move(self.glob(f"{name}/*"), target)
                continue
            if "/" in name:
                target.make(name.rpartition("/")[0])
            if not self._fs.rename(self._child(name), target._child(name)):
                raise OSError(f"Could not move {self.path}/{name} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically; return False if it already exists."""
        temp_name = f".draft-{uuid4().hex}"
        self.write_text(temp_name, text)
        with _RENAME_LOCK:
            if not self.exists(name) and self._fs.rename(
                self._child(temp_name), self._child(name)
            ):
                return True
        self._fs.delete(self._child(temp_name), False)
        return False


class ManagedFolder(Folder):
    """A folder with a unique generated name. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._child(""))
        self._fs.delete(self._child(""), True)


class TemporaryFolder(ManagedFolder):
    """A new folder that is deleted on `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self.make()
        self._fs.deleteOnExit(self._child(""))
