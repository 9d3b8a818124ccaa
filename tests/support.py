"""Helpers for building test data and comparing results with Python values or SQL definitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tidemark.fleet.definitions import get_sql_definition
from tidemark.fleet.tables import SCHEMAS

OPEN_END_TIME = datetime(9999, 12, 31)


def at(day: int, hour: int = 6) -> datetime:
    """Return a timestamp for the given day and hour in January 2024."""
    return datetime(2024, 1, day, hour)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows of mixed types, comparing floats last because they may have rounding errors."""

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_keys, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if len(actual_row) != len(expected_row) or not all(
            map(_is_close, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


def xxh64(parts: Iterable[bytes | None]) -> int:
    """Return the signed XXH64 of non-null ``parts``, from seed 42 with each hash seeding the next."""
    seed = 42
    for part in parts:
        if part is not None:
            seed = xxhash.xxh64_intdigest(part, seed)
    return seed - (seed >> 63 << 64)


def connect_fleet_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with fleet table views and UDFs for hashing keys."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    connection.create_function(
        "xxh64", xxh64, ["BLOB[]"], "BIGINT", null_handling="special"
    )
    connection.create_function("le64", _little_endian_encoder(8), ["BIGINT"], "BLOB")
    connection.create_function("le32", _little_endian_encoder(4), ["INTEGER"], "BLOB")
    return connection


def assert_matches_definition(
    spark: SparkSession, model: Callable, data_dir: str
) -> None:
    """Assert that a fleet model returns the same columns, types and rows as its SQL definition."""
    actual = model(spark, data_dir).toArrow()
    with connect_fleet_database(data_dir) as connection:
        expected = connection.sql(get_sql_definition(model)).to_arrow_table()
    assert _flat_types(actual) == _flat_types(expected)
    assert_same_rows(actual, collect_sorted_rows(expected))


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _little_endian_encoder(num_bytes: int) -> Callable[[int], bytes]:
    return lambda value: value.to_bytes(num_bytes, "little", signed=True)


def _flat_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "nested" if pa.types.is_nested(f.type) else str(f.type))
        for f in table.schema
    ]
