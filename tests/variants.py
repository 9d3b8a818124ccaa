"""Edge-case variants of the fleet tables, with synthetic data quality issues for testing."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidemark.fleet.tables import SCHEMAS

_NON_NULLABLE_COLUMNS = {
    "meta_line_id",
    "meta_load_ts",
    "meta_arrival_ts",
    "move_id",
    "meta_is_current",
    "meta_valid_from",
    "meta_valid_to",
    "snapshot_date",
    "job_name",
    "log_id",
    "logged_at",
    "run_id",
    "stage",
    "status",
}
_KEY_COLUMNS = {
    "vehicle_code",
    "contract_code",
    "suk_vehicle_key",
    "buk_vehicle_code",
    "department_id",
}


def write_tables_with_rows(
    source_dir: str, folder: Path, rows_by_table: dict[str, list[dict]]
) -> str:
    """Write ``rows_by_table`` using the schemas in ``source_dir``. Omitted columns are null."""
    for name in SCHEMAS:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_empty_tables(source_dir: str, folder: Path) -> str:
    """Write empty tables with the same schemas as those in ``source_dir``."""
    return write_tables_with_rows(source_dir, folder, {})


def write_dirty_tables(source_dir: str, folder: Path, seed: int = 1) -> str:
    """Write shuffled tables with extra nulls, duplicates, hot keys and boundary timestamps."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name != "segment_csv":
            rows = _inject_dirty_data(
                name, table.to_pylist(), random.Random(f"{name}{seed}")
            )
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _inject_dirty_data(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    non_nullable = _NON_NULLABLE_COLUMNS | (
        {"suk_vehicle_key"} if table_name == "dim_vehicle" else set()
    )
    first_column = next(iter(rows[0]))
    if first_column.endswith("_id"):
        rows = list({row[first_column]: row for row in rows}.values())
    hot_keys = {
        key: min(row[key] for row in rows if row[key])
        for key in _KEY_COLUMNS & set(rows[0])
    }

    dirty_rows = []
    for row in rows:
        for column, value in row.items():
            if column not in non_nullable and rng.random() < 0.05:
                row[column] = None
            elif column not in non_nullable and rng.random() < 0.03:
                row[column] = rng.choice(rows)[column]
            elif column in hot_keys and rng.random() < 0.2:
                row[column] = hot_keys[column]
            elif column == "meta_load_ts":
                row[column] = _shift_to_day_boundary(value)
        dirty_rows += [row] * rng.choice([1] * 8 + [2, 3])
    rng.shuffle(dirty_rows)
    return dirty_rows


def _shift_to_day_boundary(timestamp: datetime) -> datetime:
    """Shift batch timestamps on selected days to the day's first or last microsecond."""
    midnight = datetime(timestamp.year, timestamp.month, timestamp.day)
    boundaries = {0: midnight, 1: midnight + timedelta(days=1, microseconds=-1)}
    return boundaries.get(timestamp.day % 4, timestamp)
