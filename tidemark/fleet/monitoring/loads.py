"""Reports on pending batches, load audits and late-arriving rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import READING_SPEC, VEHICLE_SPEC
from tidemark.fleet.tables import (
    ARRIVAL_TS,
    BRONZE_FEEDS,
    LOAD_TS,
    read_feeds,
    read_table,
    table_path,
)
from tidemark.operators import scd1
from tidemark.operators.batches import find_pending_batches, with_lateness
from tidemark.operators.changes import audit_snapshots, join_old_and_new
from tidemark.operators.rows import union_all
from tidemark.operators.skew import salted_join
from tidemark.session import run_concurrently
from tidemark.sources.scratch import materialize
from tidemark.sources.target import Target, Write


def feed_backlog(
    spark: SparkSession, data_dir: str, targets: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return each feed's pending batches in load order. Pass None for a missing target."""

    def get_backlog(feed: str) -> DataFrame:
        pending = find_pending_batches(
            read_table(spark, data_dir, feed), LOAD_TS, targets[feed]
        )
        return pending.select(F.lit(feed).alias("feed"), "*")

    return union_all(
        run_concurrently(spark, [partial(get_backlog, feed) for feed in targets])
    )


def vehicle_load_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return an audit of each vehicle snapshot's contents and changes."""
    audit = audit_snapshots(
        read_table(spark, data_dir, "bronze_vehicles"), VEHICLE_SPEC
    )
    target = Target(spark, table_path(spark, warehouse, "vehicle_load_audit"))
    target.commit(rows=Write(audit))
    return target.read()


def late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's batches with lines that arrived after a later batch started arriving."""
    feed_rows = read_feeds(spark, data_dir, BRONZE_FEEDS)
    lines = with_lateness(feed_rows, LOAD_TS, ARRIVAL_TS, feeds=["feed"]).distinct()
    return (
        lines.groupBy("feed", LOAD_TS)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_late").alias("late_lines"),
            F.bool_and("is_late").alias("whole_batch"),
            F.max("overtaken_at").alias("overtaken_at"),
            F.max(ARRIVAL_TS).alias("last_arrival_at"),
        )
        .filter(F.col("late_lines") > 0)
    )


def readings_lost_to_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are missing or differ in a high-water-mark load versus a full rebuild.

    Only keys with a late-arriving row can differ, so the comparison is limited to those keys.
    """
    keys = READING_SPEC.key_columns
    readings = with_lateness(
        read_table(spark, data_dir, "bronze_odometer"), LOAD_TS, ARRIVAL_TS
    )
    late_keys = materialize(readings.filter("is_late").select(*keys).distinct())
    readings = materialize(salted_join(readings, late_keys, keys, "left_semi"))
    loaded, rebuilt = (
        scd1.catch_up(None, source, READING_SPEC).select(
            *keys, "odometer_km", "reading_source"
        )
        for source in (readings.filter(~F.col("is_late")), readings)
    )
    comparison = join_old_and_new(loaded, rebuilt, keys)
    return comparison.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys,
        F.when(F.col("old").isNull(), "missing")
        .otherwise("different")
        .alias("problem"),
        F.col("old.odometer_km").alias("loaded_km"),
        F.col("new.odometer_km").alias("rebuilt_km"),
    )
