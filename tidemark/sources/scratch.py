"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import hadoop_path

# Scratch paths to clean up for each active ``temporary_steps`` scope, outermost first.
_active_scratch_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "open_blocks", default=()
)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = f"file://{_local_root().name}"
    return f"{root.rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, keep: bool = False, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table using the writer ``options``, and read it back.

    This truncates lineage and tolerates executor loss. It also gives Spark accurate size
    statistics, so a later join broadcasts the table only if it is small. With ``keep``, the table
    outlives the innermost :func:`temporary_steps` scope.
    """
    path = scratch_folder(rows.sparkSession, "step")
    rows.write.options(**options).parquet(path)
    if scopes := _active_scratch_scopes.get()[: -1 if keep else None]:
        scopes[-1].append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`materialize` wrote within this scope."""
    scratch_paths: list[str] = []
    token = _active_scratch_scopes.set((*_active_scratch_scopes.get(), scratch_paths))
    try:
        yield
    finally:
        _active_scratch_scopes.reset(token)
        for path in scratch_paths:
            file_system, jvm_path = hadoop_path(spark, path)
            file_system.delete(jvm_path, True)


@cache
def _local_root() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tidemark-", ignore_cleanup_errors=True)
