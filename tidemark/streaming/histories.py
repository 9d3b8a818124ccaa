"""Streaming jobs that maintain an SCD Type 2 history table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import TimeLike, time_literal
from tidemark.operators.batches import BATCH, get_high_water_mark
from tidemark.operators.repair import find_revisions
from tidemark.operators.rows import union_all
from tidemark.operators.scd2 import build_history
from tidemark.operators.screening import set_aside
from tidemark.operators.skew import broadcast_if_small
from tidemark.operators.spec import LINE_ID, TIME, LoadSpec
from tidemark.plans.catch_up import catch_up
from tidemark.plans.loads import QUARANTINE, Type2
from tidemark.sources.target import (
    Target,
    Write,
    append,
    empty_table,
    get_partition_values,
)
from tidemark.streaming.arrivals import drain

_RECEIVED = "received"
_PENDING = "waiting"


def keep_history(
    changes: DataFrame,
    path: str,
    checkpoint: str,
    load: Type2,
    loaded: DataFrame | None = None,
) -> Target:
    """Maintain SCD Type 2 history from a change stream with late, duplicate or out-of-order rows.

    All source rows are retained in the ``received`` table, partitioned by batch date, because a
    row identical to its predecessor starts a new version if a late row later falls between them.
    Each micro-batch revises only the keys it contains and skips partitions before its earliest
    row. To take over a history built by batch loads, pass their source rows as ``loaded``.
    """
    spec = load.spec
    versioning = load.versioning
    partition_expr = _batch_date_partition_expr(load.spec)
    if load.detects_deletions:
        raise ValueError("deletions need whole snapshots; use keep_snapshot_history")
    target = Target(changes.sparkSession, path)
    target.create(load.shape(changes).schema, load.layout)
    if target.stored() is not None and not target.has(_RECEIVED):
        if loaded is None:
            raise ValueError(
                f"{path} was not built by a stream; pass the rows it was loaded from"
            )
        target.commit(received=append(loaded, partition_expr))

    def process_batch(batch_df: DataFrame) -> None:
        batch_dates = get_partition_values(batch_df, partition_expr)
        if target.has(_RECEIVED):
            min_date = min(filter(None, batch_dates), default=str(date.max))
            dates_to_read = [
                day for day in target.partitions(_RECEIVED) if day and day >= min_date
            ]
            source_df = target.read(_RECEIVED, dates_to_read).unionByName(batch_df)
            revisions = find_revisions(
                target.read(), source_df, batch_df, spec, versioning
            )
            history_write = load.revise(target, revisions)
        else:
            history_write = Write(
                build_history(batch_df, spec, versioning), load.layout
            )
        target.commit(
            rows=history_write, received=append(batch_df, partition_expr, batch_dates)
        )

    drain(changes, checkpoint, process_batch)
    return target


def keep_snapshot_history(
    lines: DataFrame, control_totals: DataFrame, path: str, checkpoint: str, load: Type2
) -> Target:
    """Maintain SCD Type 2 history with delete detection from a stream of full snapshots.

    A partial snapshot would look like a mass deletion, so the producer declares each snapshot in
    ``control_totals`` (the time column and its ``line_count``). Rows are buffered in the
    ``waiting`` table until their snapshot and all earlier ones are complete. A snapshot declared
    with zero lines deletes every key. Rows for a snapshot that is no longer pending, including
    redelivered rows, go to ``quarantine`` as ``late``; ``repair_history`` can backfill them.
    """
    spark, spec = lines.sparkSession, load.spec
    spec.require("line_id")
    if spec.by_day:
        raise ValueError("snapshots are applied one by one, not by day")
    partition_expr = _batch_date_partition_expr(spec)

    def is_pending(df: DataFrame, target: Target) -> Column:
        """Return a predicate matching rows whose snapshot has not been applied yet."""
        batch = spec.source_batch(df)
        high_water_mark = time_literal(target.progress, spec.batch_type(df))
        return batch.isNotNull() & (
            high_water_mark.isNull() | (batch > high_water_mark)
        )

    def process_batch(batch_df: DataFrame) -> None:
        target = Target(spark, path)
        buffered_df = target.read(_PENDING)
        pending_filter = is_pending(batch_df, target)
        expected_counts_df = control_totals.filter(
            is_pending(control_totals, target)
        ).select(spec.source_batch(control_totals).alias(BATCH), "line_count")
        combined_df = buffered_df.filter(pending_filter).unionByName(batch_df)
        snapshots = _summarize_snapshots(
            combined_df, pending_filter, expected_counts_df, spec
        )

        writes = {}
        if not snapshots.filter("is_late").isEmpty():
            writes[QUARANTINE] = append(
                set_aside(spec.prepare(batch_df.filter(~pending_filter)), "late")
            )
        if cutoff := _last_complete_snapshot(snapshots):
            target = catch_up(
                combined_df.filter(pending_filter),
                path,
                load,
                through=cutoff,
                expected=expected_counts_df,
            )

        applied_dates = get_partition_values(
            buffered_df.filter(~is_pending(buffered_df, target)), partition_expr
        )
        snapshot_times_df = snapshots.select(F.col(TIME).alias(spec.time_column))
        if not snapshot_times_df.filter(
            is_pending(snapshot_times_df, target)
        ).isEmpty():
            candidates_df = target.read(_PENDING, applied_dates).unionByName(batch_df)
            writes[_PENDING] = Write(
                candidates_df.filter(is_pending(candidates_df, target)),
                partition_expr,
                replaces=applied_dates,
            )
        elif applied_dates:
            writes[_PENDING] = Write(
                empty_table(spark, buffered_df.schema),
                partition_expr,
                replaces=applied_dates,
            )
        target.commit(**writes)

    initial_target = Target(spark, path)
    initial_target.create(load.shape(lines).schema, load.layout)
    initial_target.create(lines.schema, partition_expr, _PENDING)
    drain(lines, checkpoint, process_batch)
    if Target(spark, path).version == initial_target.version:
        # No new files arrived, but a new control total may complete an already buffered snapshot.
        process_batch(empty_table(spark, lines.schema))
    return Target(spark, path)


def _batch_date_partition_expr(spec: LoadSpec) -> str:
    return f"date(`{spec.time_column}`)"


def _summarize_snapshots(
    lines: DataFrame,
    pending_filter: Column,
    expected_counts_df: DataFrame,
    spec: LoadSpec,
) -> DataFrame:
    """Return one row per snapshot with ``is_late`` and ``is_whole`` flags, scanning ``lines`` once.

    ``TIME`` comes from the snapshot's lines, so it is null if only the control total has arrived.
    """
    distinct_lines_df = lines.select(
        spec.source_batch(lines).alias(TIME),
        F.when(pending_filter, F.col(spec.line_id)).alias(LINE_ID),
        (~pending_filter).alias("is_late"),
    ).distinct()
    by_snapshot = union_all(
        [distinct_lines_df.withColumn(BATCH, F.col(TIME)), expected_counts_df]
    ).groupBy(BATCH)
    summary_df = by_snapshot.agg(
        F.max(TIME).alias(TIME),
        (F.count_if("is_late") > 0).alias("is_late"),
        F.coalesce(F.count(LINE_ID) >= F.max("line_count"), F.lit(False)).alias(
            "is_whole"
        ),
    )
    return broadcast_if_small(summary_df)


def _last_complete_snapshot(snapshots: DataFrame) -> TimeLike | None:
    """Return the last pending snapshot before any that is incomplete or has no control total."""
    pending_df = snapshots.filter(~F.col("is_late")).coalesce(1)
    flagged_df = pending_df.withColumn(
        "is_due", F.min("is_whole").over(Window.orderBy(BATCH))
    )
    return get_high_water_mark(flagged_df.filter("is_due"), BATCH)
