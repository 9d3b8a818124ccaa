"""Temporal joins and point-in-time lookups over versioned data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import ceil_to_date
from tidemark.operators.rows import all_not_null, union_all
from tidemark.operators.skew import find_skewed_keys, salted_join
from tidemark.sources.scratch import materialize

# Time slicing adds several shuffles, so use it only for keys skewed enough to cause stragglers.
TIME_SLICE_THRESHOLD_ROWS = 50_000


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
    *,
    tiebreak: Sequence[str] = (),
    key_sources: Sequence[DataFrame] = (),
    hot_key_rows: int = TIME_SLICE_THRESHOLD_ROWS,
) -> DataFrame:
    """Join each event to the latest version of its key that starts at or before the event time.

    Each event is returned exactly once, with nulls if no version matches. Events and versions are
    unioned and sorted instead of joined pairwise, so the work is linear in both. Keys with more
    than ``hot_key_rows`` rows are split into time slices that are processed by separate tasks.

    Args:
        tiebreak: Columns that break ties between versions with the same start. The highest wins.
        key_sources: Tables to scan for hot keys when that is cheaper than recomputing
            ``events`` and ``versions``; typically their upstream tables.
    """
    fields = list(
        dict.fromkeys([version_time, *tiebreak, *versions.drop(*keys).columns])
    )
    updates = versions.filter(all_not_null([*keys, version_time])).select(
        *keys,
        F.col(version_time).alias(event_time),
        F.struct(*fields).alias("_version"),
    )
    key_rows = union_all(
        [table.select(*keys) for table in key_sources or (events, versions)]
    )
    hot_keys = find_skewed_keys(key_rows, keys, hot_key_rows)
    if hot_keys is None:
        resolved = _resolve_by_key(events, updates, keys, event_time)
    else:
        is_hot = hot_keys.include_row()
        non_hot = _resolve_by_key(
            events.filter(~is_hot), updates.filter(~is_hot), keys, event_time
        )
        hot = _resolve_by_time_slice(
            events.filter(is_hot), updates.filter(is_hot), keys, event_time
        )
        resolved = non_hot.unionByName(hot)
    return resolved.select(*events.columns, "_version.*")


def _resolve_by_key(
    events: DataFrame, updates: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    timeline = union_all([events.withColumn("_is_event", F.lit(True)), updates])
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(time_column, F.asc_nulls_first("_is_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    resolved = timeline.withColumn("_version", F.max("_version").over(running_window))
    return resolved.filter("_is_event").drop("_is_event")


def _resolve_by_time_slice(
    events: DataFrame, updates: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Resolve distinct timestamps in ten-minute slices, forward-filling versions across slices."""
    events = materialize(events)
    time_slice = F.substring(
        F.col(time_column).cast("string"), 1, len("yyyy-MM-dd HH:m")
    )
    timestamps = (
        union_all([events.select(*keys, time_column), updates])
        .groupBy(*keys, time_column)
        .agg(F.max("_version").alias("_version"))
        .withColumn("_slice", time_slice)
    )
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_start_versions = (
        timestamps.groupBy(*keys, "_slice")
        .agg(F.max("_version").alias("_version"))
        .select(
            *keys,
            "_slice",
            F.max("_version").over(prior_slices_window).alias("_version"),
        )
    )
    timeline = union_all(
        [timestamps.withColumn("_is_instant", F.lit(True)), slice_start_versions]
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_column)
    resolved = timeline.withColumn("_version", F.max("_version").over(slice_window))
    lookup = materialize(
        resolved.filter("_is_instant").select(*keys, time_column, "_version")
    )
    # Avoid join skew: many events can share a timestamp (e.g. the open end) or have null keys.
    has_join_keys = all_not_null([*keys, time_column])
    joined = salted_join(
        events.filter(has_join_keys), lookup, [*keys, time_column], "left"
    )
    return union_all([joined, events.filter(~has_join_keys)])


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join the versions of two histories on matching keys and overlapping validity intervals.

    Both inputs have half-open intervals in ``start`` and ``end``; the result holds their
    intersection in the same columns. ``right`` should be the history whose natural key is ``keys``,
    so that each left row is compared with at most one version per batch. ``key_source`` is a table
    to scan for the hot keys of ``left``.
    """
    renamed = right.withColumnsRenamed({start: "_start", end: "_end"})
    bounds = {start: F.greatest(start, "_start"), end: F.least(end, "_end")}
    pairs = salted_join(left, renamed, keys, key_source=key_source).filter(
        bounds[start] < bounds[end]
    )
    return pairs.withColumns(bounds).drop("_start", "_end")


def find_late_arrival_discrepancies(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    arrival_time: str,
    values: Sequence[str],
    first: date,
    last: date,
) -> DataFrame:
    """Find the midnights from ``first`` to ``last`` at which a key's latest row had not arrived.

    ``order`` ranks a key's rows and must begin with the effective time. Returns the keys,
    ``as_of_date`` and the structs ``known_row`` (the latest row that had arrived, or null) and
    ``true_row`` (the row actually in effect). Only dates on which either changes are sorted, and
    only date ranges in which they differ are exploded.
    """
    row = F.struct(*order, *values)
    effective_date = F.greatest(ceil_to_date(F.col(order[0])), F.lit(first))
    known_date = F.greatest(effective_date, ceil_to_date(F.col(arrival_time)))
    change_days = df.filter(all_not_null(keys)).withColumn(
        "day", F.explode(F.array_distinct(F.array(effective_date, known_date)))
    )
    daily_changes = (
        change_days.filter(F.col("day") <= F.lit(last))
        .groupBy(*keys, "day")
        .agg(
            F.max(F.when(F.col("day") == known_date, row)).alias("known_row"),
            F.max(row).alias("true_row"),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("day")
    states = daily_changes.withColumns(
        {
            "known_row": F.max("known_row").over(key_window),
            "true_row": F.max("true_row").over(key_window),
            "through": F.coalesce(
                F.date_sub(F.lead("day").over(key_window), 1), F.lit(last)
            ),
        }
    )
    return states.filter(~F.col("true_row").eqNullSafe(F.col("known_row"))).select(
        *keys,
        F.explode(F.sequence("day", "through")).alias("as_of_date"),
        "known_row",
        "true_row",
    )
