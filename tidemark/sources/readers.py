"""Read tables that may not exist yet, and create small DataFrames from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources.target import MAIN_TABLE, Target, empty_table

_NOT_FOUND_ERRORS = {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"}


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a path if it contains a slash, otherwise as a catalog table.

    A path to a :class:`Target`, or to one of its tables such as ``<path>/quarantine``, returns
    that table's current version. Any other path is read as plain Parquet.
    """
    if "/" not in source:
        return spark.table(source)
    parent, _, table_name = source.rstrip("/").rpartition("/")
    if (target := Target(spark, source)).version:
        return target.read(MAIN_TABLE)
    if (
        parent
        and not parent.endswith("/")
        and (target := Target(spark, parent)).has(table_name)
    ):
        return target.read(table_name)
    return spark.read.parquet(source)


def read_if_exists(spark: SparkSession, source: str) -> DataFrame | None:
    """Call :func:`read_source`, returning None for a missing table. Other errors propagate."""
    try:
        return read_source(spark, source)
    except AnalysisException as error:
        if is_missing_table(error):
            return None
        raise


def is_missing_table(error: Exception) -> bool:
    """Return whether ``error`` indicates a missing path or catalog table."""
    return (
        isinstance(error, AnalysisException)
        and error.getCondition() in _NOT_FOUND_ERRORS
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame that can be evaluated without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return empty_table(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)
