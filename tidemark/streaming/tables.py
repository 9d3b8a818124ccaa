"""Streaming jobs that maintain append-only, current-state and aggregate tables.

Late rows must never be dropped, which rules out a watermark, so a state store would grow without
bound. These jobs use the target table as their state instead, and read only the partitions
affected by each micro-batch. Processing a micro-batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from tidemark.operators.rows import all_not_null, latest_per_key
from tidemark.operators.skew import null_safe_skew_join
from tidemark.plans.loads import QUARANTINE, Writes
from tidemark.sources.scratch import materialize
from tidemark.sources.target import (
    MAIN_TABLE,
    Partitions,
    Target,
    append,
    get_partition_values,
    require_partitioned_by_key,
)
from tidemark.streaming.arrivals import drain

_SEEN = "seen"


def append_once(
    lines: DataFrame, path: str, checkpoint: str, *, line_id: str, partition_by: str
) -> Target:
    """Append rows, deduplicating by ``line_id``.

    Duplicates are assumed to be identical, so they always fall into the same partition.
    """
    target = Target(lines.sparkSession, path)
    target.create(lines.schema, partition_by)
    # Map null IDs to the null partition so that listing partitions also detects them.
    partition_or_null_expr = (
        partition_by and f"if(`{line_id}` IS NULL, NULL, {partition_by})"
    )

    def process_batch(batch_df: DataFrame) -> None:
        partitions = get_partition_values(batch_df, partition_or_null_expr)
        new_df = _deduplicate_new_lines(
            batch_df, target.stored(MAIN_TABLE, partitions), line_id
        )
        quarantine_writes = _quarantine_null_ids(batch_df, line_id, partitions)
        target.commit(
            rows=append(new_df, partition_by, partitions), **quarantine_writes
        )

    drain(lines, checkpoint, process_batch)
    return target


def keep_latest(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    partition_by: str | None = None,
) -> Target:
    """Upsert the latest row per key by ``order``, so a late row never overwrites a newer one.

    Rows with a null in any key column are dropped. ``partition_by`` must depend only on the keys.
    """
    target = _keyed_target(rows, path, keys, partition_by)

    def process_batch(batch_df: DataFrame) -> None:
        def merge(stored: DataFrame | None) -> DataFrame:
            return latest_per_key(_union_with_stored(stored, batch_df), keys, order)

        target.commit(rows=target.rewrite(merge, batch_df, partition_by))

    drain(rows.filter(all_not_null(keys)), checkpoint, process_batch)
    return target


def keep_totals(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    *,
    line_id: str,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
    partition_by: str | None = None,
) -> Target:
    """Maintain running aggregates per key, counting each ``line_id`` once.

    ``measures`` maps columns of ``lines`` to aggregate functions that can merge partial results,
    such as ``sum``, ``min`` and ``max``. Processed IDs are committed to the ``seen`` table
    together with the totals. ``partition_by`` must depend only on the keys.
    """
    column_types = dict(lines.dtypes)

    def aggregate_measures(rows: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_fn(name).cast(column_types[name]).alias(name)
            for name, agg_fn in measures.items()
        ]
        return rows.groupBy(*keys).agg(*agg_exprs)

    target = _keyed_target(aggregate_measures(lines), path, keys, partition_by)

    def process_batch(batch_df: DataFrame) -> None:
        partitions = get_partition_values(batch_df, partition_by)
        new_df = materialize(
            _deduplicate_new_lines(batch_df, target.stored(_SEEN, partitions), line_id)
        )

        def merge(stored: DataFrame | None) -> DataFrame:
            return aggregate_measures(
                _union_with_stored(stored, new_df.select(*keys, *measures))
            )

        seen_write = append(new_df.select(line_id, *keys), partition_by, partitions)
        totals_write = target.rewrite(merge, new_df, partition_by)
        target.commit(
            rows=totals_write,
            seen=seen_write,
            **_quarantine_null_ids(batch_df, line_id),
        )

    drain(lines.select(line_id, *keys, *measures), checkpoint, process_batch)
    return target


def keep_aggregates(
    aggregates: DataFrame,
    path: str,
    checkpoint: str,
    *,
    keys: Sequence[str],
    partition_by: str | None = None,
) -> Target:
    """Upsert a streaming aggregation by ``keys``. The groups must fit in Spark's state store."""
    target = _keyed_target(aggregates, path, keys, partition_by)

    def process_batch(updates_df: DataFrame) -> None:
        def merge(stored: DataFrame | None) -> DataFrame:
            if stored is None:
                return updates_df
            return updates_df.unionByName(
                null_safe_skew_join(stored, updates_df, keys, "left_anti")
            )

        target.commit(rows=target.rewrite(merge, updates_df, partition_by))

    drain(aggregates, checkpoint, process_batch, output_mode="update")
    return target


def _keyed_target(
    template_df: DataFrame, path: str, keys: Sequence[str], partition_by: str | None
) -> Target:
    require_partitioned_by_key(template_df.select(*keys), partition_by)
    target = Target(template_df.sparkSession, path)
    target.create(template_df.schema, partition_by)
    return target


def _union_with_stored(stored: DataFrame | None, batch_df: DataFrame) -> DataFrame:
    return batch_df if stored is None else stored.unionByName(batch_df)


def _quarantine_null_ids(
    batch_df: DataFrame, line_id: str, partitions: Partitions = None
) -> Writes:
    """Build a ``quarantine`` write for any rows with a null ID, which cannot be deduplicated.

    Passing ``partitions`` can skip the scan; it must include the null partition if such rows exist.
    """
    if partitions is not None and None not in partitions:
        return {}
    null_id_df = batch_df.filter(~all_not_null([line_id]))
    return {} if null_id_df.isEmpty() else {QUARANTINE: append(null_id_df)}


def _deduplicate_new_lines(
    batch_df: DataFrame, stored: DataFrame | None, line_id: str
) -> DataFrame:
    """Deduplicate by ``line_id``, dropping null IDs and IDs already in ``stored``."""
    deduped_df = batch_df.filter(all_not_null([line_id])).dropDuplicates([line_id])
    if stored is None:
        return deduped_df
    return deduped_df.join(stored.select(line_id), line_id, "left_anti").select(
        *batch_df.columns
    )
