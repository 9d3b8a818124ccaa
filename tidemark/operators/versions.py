"""Compute SCD Type 2 version boundaries for any number of batches in a single pass.

Loading batches one at a time would read and rewrite the history once per batch. Instead, each
key's observations are ordered by time after its stored current version, and window functions
detect changes and missing keys. All windows use the same partitioning and ordering, so the
entire catch-up needs only one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.metadata import IS_CURRENT, VALID_FROM, VALID_TO, WRITTEN_AT
from tidemark.functions.times import OPEN_END, TimeLike, time_literal, timestamp_type
from tidemark.operators.batches import BATCH, IS_PARTIAL, with_adjacent_batches
from tidemark.operators.rows import union_all
from tidemark.operators.screening import (
    IS_REPEAT,
    NEXT_SEEN_BATCH,
    key_timeline_window,
    next_observation,
)
from tidemark.operators.skew import broadcast_if_small
from tidemark.operators.spec import TIME, LoadSpec, Versioning

MISSING_FROM_SNAPSHOT = "_missed"
IS_VERSION_START = "_starts"
IS_REVISED = "_is_revised"

# The write time recorded on rows: a fixed timestamp or a function of the batch time.
WriteTime = TimeLike | Callable[[Column], Column]


def write_time(written_at: WriteTime, batch_time: Column, dtype: str) -> Column:
    """Return the write time for the rows of a batch."""
    return (
        written_at(batch_time).cast(dtype)
        if callable(written_at)
        else time_literal(written_at, dtype)
    )


def filter_changed_rows(
    observations: DataFrame, spec: LoadSpec, keep: Column | bool = False
) -> DataFrame:
    """Keep each key's stored row and the observations that differ from the previous one.

    ``IS_VERSION_START`` distinguishes these from any additional rows retained by ``keep``.
    """
    marker = spec.change_marker(observations)
    is_start = _starts_version(marker, F.lag(marker).over(key_timeline_window(spec)))
    candidates = observations.filter(F.col(IS_REPEAT).isNull() | keep)
    return candidates.withColumn(IS_VERSION_START, is_start).filter(
        F.col(IS_VERSION_START) | keep
    )


def next_version_start(spec: LoadSpec) -> Column:
    """Return the time of the key's next observation that starts a version."""
    return next_observation(IS_VERSION_START, [TIME], spec)[TIME]


def build_snapshot_sequence(calendar: DataFrame) -> DataFrame:
    """Map each snapshot to the previous snapshot and the next full snapshot.

    The result includes a null snapshot for stored rows to join to.
    """
    is_partial = F.col(IS_PARTIAL) if IS_PARTIAL in calendar.columns else F.lit(False)
    full_snapshot = F.when(~is_partial.eqNullSafe(True), F.col(BATCH)).alias("whole")
    null_snapshot = calendar.sparkSession.range(0, 1, 1, 1).select(
        F.lit(None), F.lit(None)
    )
    ordered = with_adjacent_batches(
        calendar.select(BATCH, full_snapshot).union(null_snapshot)
    )
    next_full_snapshot = F.expr(f"lead(whole) IGNORE NULLS OVER (ORDER BY {BATCH})")
    snapshot_seq = ordered.select(BATCH, "previous_batch", next_full_snapshot)
    return broadcast_if_small(snapshot_seq.toDF("_snapshot", "_previous", "_next"))


def with_missing_snapshot(
    observations: DataFrame,
    spec: LoadSpec,
    snapshot_seq: DataFrame,
    keep: Column | bool = False,
) -> DataFrame:
    """Add ``MISSING_FROM_SNAPSHOT``: the next full snapshot, if the key is missing from it.

    This is derived from the key's next observation, avoiding a cross join of keys and snapshots.
    Observations that are unchanged from the previous snapshot and not missing from the next one
    are dropped unless they match ``keep``.
    """
    joined = observations.join(
        snapshot_seq, spec.batch().eqNullSafe(F.col("_snapshot")), "left"
    )
    marked = joined.withColumn(
        MISSING_FROM_SNAPSHOT, _snapshot_if_key_missing(F.col("_next"))
    )
    is_redundant = (F.col(IS_REPEAT) == F.col("_previous")) & F.col(
        MISSING_FROM_SNAPSHOT
    ).isNull()
    return marked.filter(~is_redundant.eqNullSafe(True) | keep).drop(
        *snapshot_seq.columns
    )


def find_versions(
    observations: DataFrame,
    spec: LoadSpec,
    versioning: Versioning,
    written_at: WriteTime,
    calendar: DataFrame,
    current: DataFrame | None = None,
    keep: Column | bool = False,
) -> DataFrame:
    """Return observations that start a version, with write time, validity bounds and current flag.

    Args:
        calendar: All snapshots being applied. Used only for delete detection.
        current: The stored versions included in ``observations``. They are returned with updated
            metadata, and with ``IS_REVISED`` set if it changed.
        keep: Condition for observations to return even if they do not start a version. Those rows
            do not have ``IS_VERSION_START`` set, and their metadata should be ignored.
    """
    dtype = timestamp_type(observations, TIME)
    missing = [
        name
        for name in (WRITTEN_AT, VALID_FROM, VALID_TO)
        if name not in observations.columns
    ]
    events = observations.select(
        "*", *[time_literal(None, dtype).alias(name) for name in missing]
    )
    write_ts = F.when(_is_stored(), F.col(WRITTEN_AT)).otherwise(
        write_time(written_at, F.col(TIME), dtype)
    )

    deletes = versioning.deletes
    if deletes is None:
        versions = filter_changed_rows(events, spec, keep)
    else:
        snapshot_seq = build_snapshot_sequence(calendar)
        events = with_missing_snapshot(events, spec, snapshot_seq, keep)
        if deletes.on_return == "reopen":
            events = _mark_changes_with_reinserts(events, spec)
        elif deletes.guard == "none":
            events = _mark_changes_with_permanent_deletes(events, spec)
        else:
            spec.require("stamp")
            lookup = _first_snapshot_after_writes(
                snapshot_seq, written_at, current, dtype
            )
            events = events.withColumn(WRITTEN_AT, write_ts).join(
                lookup, WRITTEN_AT, "left"
            )
            events = _mark_changes_with_permanent_deletes(
                events, spec, F.col("_deletable_from")
            )
        versions = _attach_deletions(events, spec, keep)

    next_start = next_version_start(spec)
    valid_to = F.when(_was_deleted(), F.col(VALID_TO))
    if deletes is not None:
        deleted_at = F.col("_deleted_at").cast(dtype)
        is_deleted = deleted_at.isNotNull()
        valid_to = valid_to.when(is_deleted, deletes.end(deleted_at))
        write_ts = F.when(
            is_deleted, write_time(written_at, deleted_at, dtype)
        ).otherwise(write_ts)
    superseded_at = versioning.end(versioning.start(next_start, dtype))
    metadata = {
        WRITTEN_AT: write_ts,
        VALID_FROM: F.coalesce(versioning.start(F.col(TIME), dtype), VALID_FROM),
        VALID_TO: F.coalesce(valid_to, superseded_at, time_literal(OPEN_END, dtype)),
        IS_CURRENT: next_start.isNull().cast("int"),
        IS_REVISED: next_start.isNotNull() | (valid_to.isNotNull() & ~_was_deleted()),
    }
    return versions.withColumns(metadata)


def _last_non_null(value: Column, spec: LoadSpec, through: int) -> Column:
    """Return the key's last non-null ``value`` up to and including row offset ``through``."""
    window = key_timeline_window(spec).rowsBetween(Window.unboundedPreceding, through)
    return F.last(value, ignorenulls=True).over(window)


def _is_stored() -> Column:
    return F.col(TIME).isNull()


def _was_deleted() -> Column:
    """Return whether the row is a stored version that an earlier load deleted."""
    return _is_stored() & (F.col(VALID_TO) != OPEN_END)


def _starts_version(marker: Column, previous_marker: Column) -> Column:
    return _is_stored() | (marker.isNotNull() & ~marker.eqNullSafe(previous_marker))


def _snapshot_if_key_missing(snapshot: Column) -> Column:
    """Return ``snapshot`` if the key is not observed again by then, otherwise null."""
    return F.when(
        F.col(NEXT_SEEN_BATCH).isNull() | (snapshot < F.col(NEXT_SEEN_BATCH)), snapshot
    )


def _first_snapshot_after_writes(
    snapshot_seq: DataFrame,
    written_at: WriteTime,
    current: DataFrame | None,
    dtype: str,
) -> DataFrame:
    """Map each distinct write time (one per load) to the first snapshot taken after it."""
    snapshots = snapshot_seq.dropna(subset="_snapshot")
    taken_at = F.col("_snapshot").cast(dtype)
    writes = snapshots.select(write_time(written_at, taken_at, dtype).alias(WRITTEN_AT))
    if current is not None:
        writes = writes.union(current.select(WRITTEN_AT))
    descending_window = Window.orderBy(
        F.desc(WRITTEN_AT), F.asc_nulls_first("_snapshot")
    )
    lookup = (
        union_all(
            [
                writes.distinct(),
                snapshots.select(taken_at.alias(WRITTEN_AT), "_snapshot"),
            ]
        )
        .withColumn("_deletable_from", F.min("_snapshot").over(descending_window))
        .filter(F.col("_snapshot").isNull())
    )
    return broadcast_if_small(lookup.drop("_snapshot"))


def _mark_changes_with_reinserts(events: DataFrame, spec: LoadSpec) -> DataFrame:
    """Mark version starts and deletions, starting a new version when a deleted key reappears."""
    marker = spec.change_marker(events)
    is_deleted = F.col(MISSING_FROM_SNAPSHOT).isNotNull() | _was_deleted()
    # The struct distinguishes "no open version" (null field) from "no state change" (null struct).
    state = F.when(
        is_deleted | marker.isNotNull(),
        F.struct(F.when(~is_deleted, marker).alias("marker")),
    )
    is_start = _starts_version(
        marker, _last_non_null(state, spec, through=-1)["marker"]
    )
    return events.withColumns(
        {IS_VERSION_START: is_start, "_deleted_at": F.col(MISSING_FROM_SNAPSHOT)}
    )


def _mark_changes_with_permanent_deletes(
    events: DataFrame, spec: LoadSpec, deletable_from: Column | None = None
) -> DataFrame:
    """Mark version starts and deletions, ignoring all of a key's rows after it is deleted.

    ``deletable_from`` is the first snapshot allowed to delete a version. A null value in that
    column means that no snapshot may delete it.
    """
    marker = spec.change_marker(events)
    is_start = _starts_version(marker, _last_non_null(marker, spec, through=-1))
    events = events.withColumn(IS_VERSION_START, is_start)

    new_version = F.when(
        F.col(IS_VERSION_START), F.struct(F.lit(deletable_from).alias("earliest"))
    )
    version = _last_non_null(new_version, spec, through=0)
    if deletable_from is None:
        deleted_at = F.when(version.isNotNull(), F.col(MISSING_FROM_SNAPSHOT))
    else:
        can_delete = (
            F.col(MISSING_FROM_SNAPSHOT).isNotNull() & version["earliest"].isNotNull()
        )
        deleted_at = F.when(
            can_delete,
            _snapshot_if_key_missing(
                F.greatest(MISSING_FROM_SNAPSHOT, version["earliest"])
            ),
        )
    events = events.withColumn("_deleted_at", deleted_at)

    is_deleted = F.when(F.col("_deleted_at").isNotNull() | _was_deleted(), True)
    events = events.withColumn("_gone", _last_non_null(is_deleted, spec, through=-1))
    is_active = F.col("_gone").isNull()
    return events.withColumns(
        {
            IS_VERSION_START: is_active & F.col(IS_VERSION_START),
            "_deleted_at": F.when(is_active, F.col("_deleted_at")),
        }
    )


def _attach_deletions(
    events: DataFrame, spec: LoadSpec, keep: Column | bool
) -> DataFrame:
    """Propagate each deletion from a version's last observation to the row that started it."""
    is_event = f"{IS_VERSION_START} OR _deleted_at IS NOT NULL"
    next_event = next_observation(is_event, [IS_VERSION_START, "_deleted_at"], spec)
    marked = events.filter(F.expr(is_event) | keep).withColumn("_following", next_event)
    next_deleted_at = F.when(
        ~F.col("_following")[IS_VERSION_START], F.col("_following._deleted_at")
    )
    deleted_at = F.when(~_was_deleted(), F.coalesce("_deleted_at", next_deleted_at))
    return marked.withColumn("_deleted_at", deleted_at).filter(
        F.col(IS_VERSION_START) | keep
    )
