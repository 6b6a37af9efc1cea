"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import os
import re
import secrets
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems where only one of two concurrent renames to the same target can succeed.
_ATOMIC_SCHEMES = {"file", "hdfs", "viewfs", "webhdfs", "swebhdfs"}


def generate_unique_name(prefix: str) -> str:
    """Append a random suffix to ``prefix`` to avoid collisions between runs."""
    return prefix + secrets.token_hex(8)


def read_single_file(spark: SparkSession, path: str) -> dict | None:
    """Read a small file's ``file_path``, ``arrived_at`` and ``content``; None for a folder."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    status = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(
        hadoop_path
    )
    if status.isDirectory():
        return None
    parent, _, name = status.getPath().toString().rpartition("/")
    return {
        "file_path": f"{parent}/{name}",
        "arrived_at": datetime(1970, 1, 1)
        + timedelta(milliseconds=status.getModificationTime()),
        "content": Folder(spark, parent).read_text(name),
    }


class Folder:
    """A handle to a folder that may not exist yet. It has no delete or overwrite operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def contains(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """List the entry names in sorted order, excluding hidden ones such as ``_SUCCESS``."""
        if not self.contains("."):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry("."))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern) or ())
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def size_of(self, name: str) -> tuple[int, int]:
        """Return the Parquet file count and total size in bytes of the subfolder ``name``."""
        file_count = len(self._glob(f"{name}/*.parquet"))
        return file_count, self._files.getContentSummary(self._entry(name)).getLength()

    def has_exclusive_names(self) -> bool:
        """Return whether ``create`` is an atomic put-if-absent. On object stores it is not."""
        return self._files.getUri().getScheme() in _ATOMIC_SCHEMES

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        return self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> bool:
        """Atomically create a file with ``content``. Return False if it already exists."""
        temp_path = self._entry(generate_unique_name("_draft-"))
        try:
            stream = self._files.create(temp_path, False)
            try:
                stream.write(content)
            finally:
                stream.close()
            return self._claim(temp_path, self._entry(name))
        finally:
            self._files.delete(temp_path, False)

    def _claim(self, temp_path, target_path) -> bool:
        try:
            if self._files.getUri().getScheme() != "file":
                return self._files.rename(temp_path, target_path)
            # A local rename overwrites an existing target, whereas a hard link fails.
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            return True
        except (FileExistsError, Py4JJavaError):
            if self._files.exists(target_path):
                return False
            raise

    def _glob(self, pattern: str):
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        return self._files.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A uniquely named folder that belongs to this run and is therefore safe for it to delete."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = generate_unique_name(prefix)
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self, name: str = ".") -> None:
        """Recursively delete the entry ``name``, or the whole folder by default."""
        self._files.delete(self._entry(name), True)
