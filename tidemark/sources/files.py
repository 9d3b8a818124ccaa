"""Read and write small files on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


class Folder:
    """An append-only folder for checkpoint and log files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs, self._path = hadoop_path(spark, path)

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist yet."""
        if not self._fs.exists(self._path):
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def read(self, name: str) -> str:
        """Return the contents of a file as text."""
        with closing(self._fs.open(self._path_of(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add(self, name: str, content: str | bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path_of(self._path, f".{uuid4().hex}.draft")
        final_path = self._path_of(self._path, name)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(f"{final_path.toString()} was written by another run")
