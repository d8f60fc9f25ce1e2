"""Read and write small metadata files on any file system that Spark supports."""

from __future__ import annotations

import os
import uuid
from contextlib import suppress

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through Hadoop's FileSystem API, which PySpark exposes only through the JVM."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(self._hadoop_path(path)).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, subfolder: str) -> list[str]:
        """List the non-hidden entries of a subfolder, or return an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        target_path = self._child(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            if not self._claim(temp_path, target_path):
                raise FileExistsError(f"{self.path}/{name} already exists")
        finally:
            self._files.delete(temp_path, False)

    def _claim(self, temp_path, target_path) -> bool:
        """Publish the file if absent. Prefer a hard link on local disk, where a rename could overwrite a concurrent write."""
        if self._files.getUri().getScheme() == "file":
            with suppress(OSError):
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
                return True
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )
