"""Directory operations on any file system Spark is configured to use.

New paths are claimed with an existence check and a rename. This is atomic on local disks and HDFS
but not on object stores, where concurrent writers need external coordination.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


def encode_path_segment(value: str) -> str:
    """Percent-encode unsafe ASCII characters so a value can be used as a single path segment."""
    return "".join(quote(c, safe="") if c.isascii() else c for c in value)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """File operations under a root directory, using the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(str(root))
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._files.makeQualified(root_path).toString()

    def path(self, relative_path: str) -> str:
        """Return the fully qualified path of a file or directory under the root."""
        return f"{self.root}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._locate(relative_path))

    def make(self, relative_path: str) -> None:
        """Create a directory if it does not exist."""
        self._files.mkdirs(self._locate(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern under the root."""
        escaped_root = escape_glob(self.root)
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}")) or []
        )
        return sorted(
            status.getPath().toString()[len(self.root) + 1 :] for status in statuses
        )

    def next_numbered(self, prefix: str) -> str:
        """Return the relative path with the next sequence number (highest + 1) for a prefix."""
        existing_numbers = [
            int(path.removeprefix(prefix)) for path in self.glob(f"{prefix}*")
        ]
        return f"{prefix}{max(existing_numbers, default=0) + 1:05d}"

    def read_text(self, relative_path: str) -> str:
        stream = self._files.open(self._locate(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = f"{relative_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, relative_path)

    def move(self, source: str, target: str) -> None:
        """Rename a path. Raises ``FileExistsError`` if the target exists or the rename fails."""
        destination = self._locate(target)
        self._files.mkdirs(destination.getParent())
        if self.exists(target) or not self._files.rename(
            self._locate(source), destination
        ):
            raise FileExistsError(self.path(target))

    def _locate(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))
