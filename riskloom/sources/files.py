"""Small-file I/O and directory listings through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.path = str(path).rstrip("/")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths of the entries under this folder that match the pattern."""
        return sorted(status.getPath().toString() for status in self._matches(pattern))

    def find(self, name_pattern: str) -> list[str]:
        """Recursively list the full paths of the entries whose names match the glob pattern."""
        paths, depth_prefix = [], ""
        while len(self._matches(f"{depth_prefix}*")):
            paths += self.glob(depth_prefix + name_pattern)
            depth_prefix += "*/"
        return paths

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or ()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(
                getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                    stream, "UTF-8"
                )
            )
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.put_json(temp_name, content)
        self.rename(temp_name, name)

    def put_json(self, name: str, content: Any) -> None:
        """Write a JSON file in place. This is not atomic, so readers may see a partial file."""
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(json.dumps(content, indent=1, default=str).encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating parent folders as needed. The target must not exist."""
        target = self._child(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def remove(self) -> None:
        """Delete this folder recursively. Use only for temporary folders created by this application."""
        self._fs.cancelDeleteOnExit(self._hadoop_path(self.path))
        self._fs.delete(self._hadoop_path(self.path), True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._fs.deleteOnExit(self._hadoop_path(self.path))
