"""Read and write file sets in formats that Spark has no writer for.

Tasks write directly to shared storage, using file names unique to each attempt, and return metadata
for the files they wrote. Spark commits that metadata as the file set's manifest. Publishing is
therefore atomic, and orphaned files from failed or speculative tasks are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.support.workers import map_batches
from tidemark.sources.files import hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the file system Spark resolves it to, so executors can use it."""
    file_system, parsed_path = hadoop_path(spark, path)
    return file_system.makeQualified(parsed_path).toString()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a qualified URI (shared mount, HDFS, S3 or GCS)."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://"), safe=":/@"))


def create(uri: str) -> pa.NativeFile:
    """Open a file for writing, creating its parent directory if needed."""
    file_system, path = resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def task_attempt_file_name() -> str:
    """Return a file name that sorts by partition and is unique to this task attempt."""
    return f"part-{TaskContext.get().partitionId():07d}-{uuid4().hex}"


def publish(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that produce ``manifest_df`` and commit it. Fail if the file set exists."""
    manifest_df.write.parquet(f"{folder}/manifest")
    return read_manifest(manifest_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which has one row per file with its name in the ``file`` column."""
    return spark.read.parquet(f"{folder}/manifest")


def map_files(
    files_df: DataFrame,
    read: Callable[..., Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Read one file per task, passing each row of ``files_df`` to ``read`` as keyword arguments."""
    partitioned_df = files_df.repartitionByRange(max(1, files_df.count()), "file")
    return map_batches(partitioned_df, partial(_read_files, read=read), schema)


def _read_files(
    batches: Iterator[pa.RecordBatch], read: Callable[..., Iterator[pa.RecordBatch]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_entry in batch.to_pylist():
            yield from read(**file_entry)
