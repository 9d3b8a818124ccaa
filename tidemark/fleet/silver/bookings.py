"""Shared-car bookings, delivered as full snapshots with no natural key or change hash."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import (
    BOOKING_VALUE_COLUMNS,
    KEYLESS_SPEC,
    history_view,
    deduplicate_lines,
)
from tidemark.fleet.tables import (
    ARRIVAL_TS,
    LINE_ID,
    LOAD_TS,
    RUN_TIME,
    read_table,
    table_path,
)
from tidemark.functions.keys import row_hash
from tidemark.functions.metadata import ROW_HASH
from tidemark.operators.batches import build_batch_calendar
from tidemark.operators.changes import find_snapshot_runs
from tidemark.operators.skew import salted_join
from tidemark.operators.spec import Projection
from tidemark.plans.catch_up import catch_up, load_batch
from tidemark.plans.loads import ContentHistory, LoadHistory, SnapshotLog
from tidemark.sources.scratch import materialize
from tidemark.sources.target import Target

BOOKING_KEY = "suk_booking_key"
_BOOKING_SPEC = replace(
    KEYLESS_SPEC, surrogate_key=BOOKING_KEY, projection=Projection(exclude=ARRIVAL_TS)
)

BOOKING_SNAPSHOTS = SnapshotLog(_BOOKING_SPEC)
BOOKING_CONTENT_HISTORY = ContentHistory(replace(_BOOKING_SPEC, by_day=True))
BOOKING_LOAD_HISTORY = LoadHistory(
    replace(
        _BOOKING_SPEC, projection=Projection(exclude=(LINE_ID, ARRIVAL_TS)), stamp=False
    )
)


def booking_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append all pending snapshots to the snapshot log, marking only the latest as current."""
    source = read_table(spark, data_dir, "bronze_pool")
    path = table_path(spark, warehouse, "booking_snapshots")
    return catch_up(source, path, BOOKING_SNAPSHOTS, written_at=run_time).read()


def booking_sightings(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Load pending days into a history with one version per booking per day.

    ``through`` is the last date to load and defaults to yesterday.
    """
    source = read_table(spark, data_dir, "bronze_pool")
    path = table_path(spark, warehouse, "booking_sightings")
    target = catch_up(source, path, BOOKING_CONTENT_HISTORY, through=through)
    return history_view(target.read(), BOOKING_KEY, *BOOKING_VALUE_COLUMNS)


def booking_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    replay: bool = True,
) -> DataFrame:
    """Load all pending batches; with ``replay``, reload the latest, superseding its first load."""
    source = read_table(spark, data_dir, "bronze_pool")
    initial_target = Target(spark, table_path(spark, warehouse, "booking_loads"))
    target = catch_up(source, initial_target.path, BOOKING_LOAD_HISTORY)
    if replay and target.progress != initial_target.progress:
        target = load_batch(source, target.path, BOOKING_LOAD_HISTORY, target.progress)
    return history_view(target.read(), BOOKING_KEY, *BOOKING_VALUE_COLUMNS, LOAD_TS)


def booking_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking line's change hash and the lowest line ID with the same hash."""
    source = read_table(spark, data_dir, "bronze_pool")
    hashed = source.withColumn(ROW_HASH, row_hash(source, BOOKING_VALUE_COLUMNS))
    lines = materialize(deduplicate_lines(hashed, ROW_HASH))
    first_line_ids = lines.groupBy(ROW_HASH).agg(F.min(LINE_ID).alias("first_line_id"))
    return salted_join(lines, first_line_ids, [ROW_HASH])


def booking_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive snapshots with the same booking and occurrence count into intervals."""
    source = read_table(spark, data_dir, "bronze_pool")
    booking_counts = source.groupBy(*BOOKING_VALUE_COLUMNS, LOAD_TS).agg(
        F.count_distinct(LINE_ID).alias("multiplicity")
    )
    group_columns = [*BOOKING_VALUE_COLUMNS, "multiplicity"]
    return find_snapshot_runs(
        booking_counts, group_columns, LOAD_TS, build_batch_calendar(source, LOAD_TS)
    ).select(
        *BOOKING_VALUE_COLUMNS,
        F.col("first_batch").alias("first_load_ts"),
        F.col("last_batch").alias("last_load_ts"),
        "snapshots",
        "multiplicity",
    )
