"""Change detection between consecutive batches of a keyed feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import null_safe_comparison_key
from tidemark.operators.batches import (
    BATCH,
    build_batch_calendar,
    with_adjacent_batches,
)
from tidemark.operators.rows import union_all
from tidemark.operators.screening import (
    select_candidates,
    key_timeline_window,
    build_observations,
)
from tidemark.operators.skew import broadcast_if_small
from tidemark.operators.spec import TIME, LoadSpec
from tidemark.operators.versions import (
    MISSING_FROM_SNAPSHOT,
    build_snapshot_sequence,
    with_missing_snapshot,
)


def build_change_feed(
    snapshots: DataFrame,
    spec: LoadSpec,
    compared: Sequence[str],
    carried: Sequence[str],
) -> DataFrame:
    """Build a change feed of inserts, updates and deletes from consecutive full snapshots.

    For updates, ``changed_columns`` lists the ``compared`` columns that changed. The ``carried``
    columns come from the newer row or, for deletes, from the last observed row.
    """
    snapshot_sequence = build_snapshot_sequence(
        build_batch_calendar(snapshots, spec.time_column)
    )
    spec = replace(spec, tracked=compared)
    observations = with_missing_snapshot(
        _prepare_observations(snapshots, spec), spec, snapshot_sequence
    )
    key_window = key_timeline_window(spec)
    changed_names = [
        F.when(~F.col(c).eqNullSafe(F.lag(c).over(key_window)), c) for c in compared
    ]
    observations = observations.withColumns(
        {
            "_stayed": F.lag(F.col(MISSING_FROM_SNAPSHOT).isNull()).over(key_window),
            "_changed": F.concat_ws(",", *changed_names),
        }
    )

    def build_event(
        time_column: str, operation: str, changed_columns: Column | None = None
    ) -> Column:
        return F.struct(
            F.col(time_column).alias(spec.time_column),
            F.lit(operation).alias("operation"),
            F.lit(changed_columns).cast("string").alias("changed_columns"),
        )

    update_event = F.when(
        F.col("_changed") != "", build_event(TIME, "update", F.col("_changed"))
    )
    upsert_event = F.when(F.col("_stayed"), update_event).otherwise(
        build_event(TIME, "insert")
    )
    delete_event = F.when(
        F.col(MISSING_FROM_SNAPSHOT).isNotNull(),
        build_event(MISSING_FROM_SNAPSHOT, "delete"),
    )
    events = observations.withColumn(
        "_event", F.explode(F.array(upsert_event, delete_event))
    )
    return events.filter(F.col("_event").isNotNull()).select(
        f"_event.{spec.time_column}",
        *spec.key_columns,
        "_event.operation",
        "_event.changed_columns",
        *carried,
    )


def find_column_changes(
    source: DataFrame, spec: LoadSpec, compared: Sequence[str]
) -> DataFrame:
    """Return one row per key, batch and changed column, with the old and new values as strings."""
    key_window = key_timeline_window(spec)
    change_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lag(name).over(key_window).cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in compared
    ]
    observations = _prepare_observations(
        source, replace(spec, tracked=compared)
    ).withColumns(
        {
            "previous_load_ts": F.lag(TIME).over(key_window),
            "_fields": F.array(*change_structs),
        }
    )
    batch_time = F.col(TIME).alias(spec.time_column)
    return (
        observations.filter(F.col("previous_load_ts").isNotNull())
        .select(*spec.key_columns, batch_time, F.inline("_fields"), "previous_load_ts")
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def find_hash_mismatches(
    source: DataFrame, spec: LoadSpec, compared: Sequence[str]
) -> DataFrame:
    """Return rows where the ``compared`` values changed but the hash did not, or vice versa."""
    observations = build_observations(
        select_candidates(spec.prepare(source), spec), spec
    )
    key_window = key_timeline_window(spec)
    change_marker = spec.change_marker(observations)
    comparison_key = null_safe_comparison_key(observations, compared)
    hash_changed = change_marker != F.lag(change_marker).over(key_window)
    values_changed = comparison_key != F.lag(comparison_key).over(key_window)
    mismatch_type = F.when(values_changed & ~hash_changed, "missed_change").when(
        hash_changed & ~values_changed, "false_change"
    )
    return observations.select(
        *spec.key_columns,
        F.col(TIME).alias(spec.time_column),
        F.lag(TIME).over(key_window).alias("previous_load_ts"),
        mismatch_type.alias("problem"),
    ).filter(F.col("problem").isNotNull())


def audit_snapshots(snapshots: DataFrame, spec: LoadSpec) -> DataFrame:
    """Count rows read, rows rejected and keys by change type for each snapshot.

    The change types are inserted, returned, changed, unchanged and deleted. Keys are pre-aggregated
    by the batch they were last seen in, so only the counts are joined to the calendar. Delete
    counts are derived from the sizes of consecutive snapshots.
    """
    observations = _prepare_observations(snapshots, spec)
    key_window = key_timeline_window(spec)
    change_marker = spec.change_marker(observations)
    transitions = observations.select(
        F.col(TIME).alias(BATCH),
        F.lag(TIME).over(key_window).alias("last_seen"),
        F.coalesce(
            change_marker != F.lag(change_marker).over(key_window), F.lit(False)
        ).alias("differs"),
    )
    transition_counts = transitions.groupBy(BATCH, "last_seen", "differs").agg(
        F.count("*").alias("keys")
    )
    grouped_by_batch = snapshots.groupBy(F.col(spec.time_column).alias(BATCH))
    calendar = with_adjacent_batches(
        grouped_by_batch.agg(F.count("*").alias("rows_read"))
    )

    def count_keys_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("keys"))), F.lit(0))

    in_previous_batch = F.col("last_seen") == F.col("previous_batch")
    counts = (
        calendar.join(transition_counts, BATCH, "left")
        .groupBy(BATCH, "rows_read")
        .agg(
            (F.col("rows_read") - count_keys_where(F.lit(True))).alias("set_aside"),
            count_keys_where(F.col("last_seen").isNull()).alias("inserted"),
            count_keys_where(~in_previous_batch).alias("returned"),
            count_keys_where(in_previous_batch & F.col("differs")).alias("changed"),
            count_keys_where(in_previous_batch & ~F.col("differs")).alias("unchanged"),
        )
    )
    previous_key_count = F.lag(F.col("rows_read") - F.col("set_aside"), 1, 0).over(
        Window.orderBy(BATCH)
    )
    deleted_count = previous_key_count - F.col("changed") - F.col("unchanged")
    return counts.withColumn("deleted", deleted_count).withColumnRenamed(
        BATCH, spec.time_column
    )


def find_snapshot_runs(
    df: DataFrame, columns: Sequence[str], time_column: str, calendar: DataFrame
) -> DataFrame:
    """Find the maximal runs of consecutive snapshots containing each combination of ``columns``.

    ``df`` must contain each combination at most once per snapshot. Each run has a ``first_batch``,
    a ``last_batch``, a ``snapshots`` count and the ``next_batch`` after it (null if none).
    """
    numbered_batches = broadcast_if_small(with_adjacent_batches(calendar))
    occurrences = df.select(*columns, F.col(time_column).alias(BATCH)).join(
        numbered_batches, BATCH
    )
    occurrence_no = F.row_number().over(Window.partitionBy(*columns).orderBy(BATCH))
    return (
        occurrences.withColumn("_missed_so_far", F.col("batch_no") - occurrence_no)
        .groupBy(*columns, "_missed_so_far")
        .agg(
            F.min(BATCH).alias("first_batch"),
            F.max(BATCH).alias("last_batch"),
            F.count("*").alias("snapshots"),
            F.max_by("next_batch", BATCH).alias("next_batch"),
        )
        .drop("_missed_so_far")
    )


def check_snapshot_sizes(
    df: DataFrame,
    time_column: str,
    line_id_column: str,
    feed_columns: Sequence[str] = (),
    lookback: int = 7,
    min_percent: int = 80,
) -> DataFrame:
    """Compare each snapshot's ``line_count`` to the median of the previous ``lookback`` snapshots.

    A snapshot is flagged as ``suspect`` if its count is below ``min_percent`` percent of that
    median (``usual_lines``). Each feed, identified by ``feed_columns``, is checked separately.
    """
    line_counts = df.groupBy(*feed_columns, time_column).agg(
        F.count_distinct(line_id_column).alias("line_count")
    )
    lookback_window = (
        Window.partitionBy(*feed_columns)
        .orderBy(time_column)
        .rowsBetween(-lookback, -1)
    )
    with_median = line_counts.withColumn(
        "usual_lines", F.percentile("line_count", 0.5).over(lookback_window)
    )
    is_below_threshold = F.col("line_count") * 100 < F.col("usual_lines") * min_percent
    return with_median.withColumn(
        "suspect", F.coalesce(is_below_threshold, F.lit(False))
    )


def join_old_and_new(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match the old and new rows of a table on ``keys``, like a null-safe full outer join.

    Each side must be unique on ``keys``. Returns the keys and the structs ``old`` and ``new``;
    a struct is null if the key is missing from that side.
    """
    row_struct = F.struct(*old.columns)
    combined = union_all(
        [
            old.select(*keys, row_struct.alias("old")),
            new.select(*keys, row_struct.alias("new")),
        ]
    )
    return combined.groupBy(*keys).agg(
        F.first("old", ignorenulls=True).alias("old"),
        F.first("new", ignorenulls=True).alias("new"),
    )


def _prepare_observations(source: DataFrame, spec: LoadSpec) -> DataFrame:
    return build_observations(
        select_candidates(spec.prepare(source), spec, keep_unhashed=True), spec
    )
