"""Versioned Parquet storage for a job's tables and load progress.

Plain Parquet has no ``MERGE``, and overwriting a table that a job is reading loses data if the
job fails midway. A job therefore writes its rows to new folders, then commits a small state
file that lists the active folders and records the job's progress::

    <path>/rows/_write=v3-9f2c.../_partition=current/part-....parquet
    <path>/quarantine/_write=v3-07ab.../part-....parquet
    <path>/state/00000003.json

Readers use the latest state file, so a job that fails before committing makes no visible changes.
Folders that a load does not replace are reused without being copied.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import run_concurrently
from tidemark.sources.files import Folder

MAIN_TABLE = "rows"

# Values of a table's partition expression, or None for all partitions.
Partitions = Collection[object] | None

_PARTITION = "_partition"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SHUFFLE_THRESHOLD_PARTITIONS = 8
_STATE_FILE_PATTERN = re.compile(r"\d{8}\.json")


@dataclass(frozen=True)
class Write:
    """A pending write to one table of a target.

    ``partition_by`` is a column name or a SQL expression. ``replaces`` lists the partitions to
    overwrite; None means all of them, so the default is a full overwrite.
    ``rebalance`` shuffles a partitioned write to produce fewer, evenly sized files.
    """

    rows: DataFrame
    partition_by: str | None = None
    replaces: Partitions = None
    rebalance: bool = True


def append(
    df: DataFrame, partition_by: str | None = None, partitions: Partitions = None
) -> Write:
    """Build an append-only write. Pass the affected ``partitions`` if known."""
    return Write(
        df, partition_by, replaces=(), rebalance=_has_many_partitions(partitions)
    )


def get_partition_values(df: DataFrame, partition_by: str | None) -> Partitions:
    """Return the distinct partition values in ``df``, or None (all) for an unpartitioned table."""
    if partition_by is None:
        return None
    values_df = df.select(F.expr(partition_by).cast("string")).distinct()
    return [row[0] for row in values_df.collect()]


def repartition_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance ``df`` by the partition expression to produce fewer, evenly sized files."""
    with_partition_df = df.withColumn(_PARTITION, F.expr(partition_by))
    return with_partition_df.hint("rebalance", _PARTITION).drop(_PARTITION)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).limit(0).select(*columns)


def _has_many_partitions(partitions: Partitions) -> bool:
    """Return whether one file per task and partition would cost more than an extra shuffle."""
    return partitions is None or len(partitions) > _SHUFFLE_THRESHOLD_PARTITIONS


def require_same_columns(target_schema: StructType, source_schema: StructType) -> None:
    """Raise ValueError if the source and target schemas differ in column names or types."""
    expected, actual = (
        {column.simpleString() for column in schema}
        for schema in (target_schema, source_schema)
    )
    if expected != actual:
        raise ValueError(
            f"columns do not match the target's: missing {sorted(expected - actual)}, "
            f"unexpected {sorted(actual - expected)}"
        )


def require_partitioned_by_key(keys_df: DataFrame, partition_by: str | None) -> None:
    """Reject partitioning on non-key columns, which could store an updated row twice."""
    try:
        keys_df.selectExpr(partition_by or "*")
    except AnalysisException as error:
        raise ValueError(
            f"partition_by may use only {keys_df.columns}; got {partition_by}"
        ) from error


@dataclass(frozen=True)
class _Table:
    schema: dict
    partition_by: str | None
    folders: list[str] = field(default_factory=list)

    def require_layout(self, schema: StructType, partition_by: str | None) -> None:
        require_same_columns(StructType.fromJson(self.schema), schema)
        if partition_by != self.partition_by:
            raise ValueError(
                f"the target is stored by {self.partition_by}, not {partition_by}"
            )

    def folders_of(self, partitions: Partitions) -> list[str]:
        if partitions is None:
            return self.folders
        requested = {
            _NULL_PARTITION if value in (None, "") else str(value)
            for value in partitions
        }
        return [
            path for path in self.folders if _parse_partition_value(path) in requested
        ]


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


class Target:
    """The tables under one path, as of when it was opened. Supports one writer at a time.

    ``progress`` is the high-water mark: the last loaded batch time or date, as an ISO string.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not path:
            raise ValueError("a target path is required")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.version = 0
        self.progress: str | None = None
        self._tables: dict[str, _Table] = {}
        self._states = Folder(spark, f"{self.path}/state")
        if state_files := [
            name for name in self._states.names() if _STATE_FILE_PATTERN.fullmatch(name)
        ]:
            state = json.loads(self._states.read(max(state_files)))
            self.version = state["version"]
            self.progress = state["progress"]
            self._tables = {
                name: _Table(**table) for name, table in state["tables"].items()
            }

    def has(self, name: str = MAIN_TABLE) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def partitions(self, name: str = MAIN_TABLE) -> set[str | None]:
        """Return the non-empty partitions as strings. Null and the empty string map to None."""
        values = (
            map(_parse_partition_value, self._tables[name].folders)
            if self.has(name)
            else ()
        )
        return {None if value == _NULL_PARTITION else value for value in values}

    def create(
        self,
        schema: StructType,
        partition_by: str | None = None,
        name: str = MAIN_TABLE,
    ) -> None:
        """Create an empty table, or validate its schema and partitioning if it already exists."""
        if self.has(name):
            self._tables[name].require_layout(schema, partition_by)
        else:
            self._publish({name: _Table(schema.jsonValue(), partition_by)}, None)

    def read(self, name: str = MAIN_TABLE, partitions: Partitions = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if not self.has(name):
            raise FileNotFoundError(f"{self.path} has no table {name!r}")
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        folders = [f"{self.path}/{folder}" for folder in table.folders_of(partitions)]
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{name}"
        )
        return reader.parquet(*folders).select(*schema.names)

    def stored(
        self, name: str = MAIN_TABLE, partitions: Partitions = None
    ) -> DataFrame | None:
        """Like :meth:`read`, but return None if no matching data has been written yet."""
        has_data = self.has(name) and self._tables[name].folders_of(partitions)
        return self.read(name, partitions) if has_data else None

    def rewrite(
        self,
        transform: Callable[[DataFrame | None], DataFrame],
        incoming_df: DataFrame,
        partition_by: str | None,
    ) -> Write:
        """Build a write that applies ``transform`` to the partitions ``incoming_df`` affects."""
        partitions = get_partition_values(incoming_df, partition_by)
        return Write(
            transform(self.stored(MAIN_TABLE, partitions)),
            partition_by,
            partitions,
            _has_many_partitions(partitions),
        )

    def commit(self, progress: object = None, **writes: Write) -> None:
        """Write the named tables, then publish them and ``progress`` in a single commit.

        Progress never decreases.
        """
        jobs = [partial(self._write, name, write) for name, write in writes.items()]
        self._publish(dict(zip(writes, run_concurrently(self.spark, jobs))), progress)

    def unused_folders(self) -> list[str]:
        """List data folders that no table references, for cleanup by a storage retention job."""
        unused = set()
        for name, table in self._tables.items():
            in_use = set(table.folders)
            for write_folder in set(self._subfolders(name)) - in_use:
                subfolders = set(self._subfolders(write_folder))
                unused |= subfolders - in_use if subfolders & in_use else {write_folder}
        return sorted(f"{self.path}/{folder}" for folder in unused)

    def _write(self, name: str, write: Write) -> _Table:
        retained_folders = []
        if write.replaces is not None and self.has(name):
            table = self._tables[name]
            table.require_layout(write.rows.schema, write.partition_by)
            retained_folders = sorted(
                set(table.folders) - set(table.folders_of(write.replaces))
            )

        folder = f"{name}/_write=v{self.version + 1}-{uuid4().hex}"
        df, partition_by = write.rows, write.partition_by
        if partition_by:
            # Keep every column in the files: folder names cannot distinguish "" from null.
            df = repartition_for_write(df, partition_by) if write.rebalance else df
            df = df.withColumn(_PARTITION, F.expr(partition_by))
        df.write.parquet(
            f"{self.path}/{folder}", partitionBy=partition_by and _PARTITION
        )
        new_folders = self._subfolders(folder) if partition_by else [folder]
        return _Table(
            write.rows.schema.jsonValue(),
            write.partition_by,
            retained_folders + new_folders,
        )

    def _subfolders(self, folder: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        return sorted(f"{folder}/{name}" for name in names if "=" in name)

    def _publish(self, updated_tables: dict[str, _Table], progress: object) -> None:
        tables = {**self._tables, **updated_tables}
        progress_values = [
            str(value) for value in (self.progress, progress) if value is not None
        ]
        state = {
            "version": self.version + 1,
            "progress": max(progress_values, default=None),
            "tables": {name: asdict(table) for name, table in tables.items()},
        }
        self._states.add(f"{state['version']:08d}.json", json.dumps(state))
        self.version, self.progress, self._tables = (
            state["version"],
            state["progress"],
            tables,
        )
