"""File listing and small metadata file I/O on any file system in the session's Hadoop config."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# A rename on the local file system overwrites its target, so serialize publishing across threads.
_PUBLISH_LOCK = threading.Lock()

# A row group cannot be split across tasks. At Parquet's default size of 128 MB, a batch would have
# fewer row groups than there are cores.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 8 << 20}


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: dict | None = None,
) -> None:
    """Write ``df`` as Parquet to a new directory.

    The ``_SUCCESS`` marker is skipped because nothing reads the directory before the write returns.
    """
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.options(**(options or {})).partitionBy(*partition_by).parquet(path)


class Folder:
    """A directory on the cluster's file system. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._resolve(""))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        return self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._resolve(f".{uuid.uuid4().hex}.tmp")
        target_path = self._resolve(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _PUBLISH_LOCK:
            published = not self._fs.exists(target_path) and self._fs.rename(
                temp_path, target_path
            )
        if not published:
            self._fs.delete(temp_path, False)
            if not self._fs.exists(target_path):
                raise OSError(f"could not write {self.path}/{name}")
        return published

    def file_sizes(self, name: str, depth: int) -> dict[str, int]:
        """Return the byte size of each non-hidden file exactly ``depth`` levels below ``name``."""
        sizes = {}
        for status in self._fs.listStatus(self._resolve(name)):
            child_name = status.getPath().getName()
            if child_name.startswith(("_", ".")):
                continue
            if depth:
                sizes.update(self.file_sizes(f"{name}/{child_name}", depth - 1))
            else:
                sizes[f"{name}/{child_name}"] = status.getLen()
        return sizes


class TemporaryFolder(Folder):
    """A uniquely named temporary directory. This library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self._fs.delete(self._resolve(""), True)

    def remove_when_application_ends(self) -> None:
        self._fs.deleteOnExit(self._resolve(""))
