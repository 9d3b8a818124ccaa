"""Match an incoming batch to target rows by key and build the resulting change set."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.rows import all_not_null, union_all
from tidemark.operators.skew import broadcast_if_small
from tidemark.sources.scratch import materialize
from tidemark.sources.target import require_same_columns


@dataclass(frozen=True)
class ChangeSet:
    """The changes a load makes to a table, which can be applied without touching other rows.

    Attributes:
        added: The rows to insert.
        revised_keys: The keys with a target row to update or delete; None for a new table.
        revise: A function that applies those updates and deletes to any subset of the target.
        rejected: The rejected source rows, if the load rejects any.
    """

    added: DataFrame
    revised_keys: DataFrame | None = None
    revise: Callable[[DataFrame], DataFrame] | None = None
    rejected: DataFrame | None = None

    def applied_to(self, target: DataFrame | None) -> DataFrame:
        """Return the union of the added rows and the revised ``target``."""
        return (
            self.added
            if target is None
            else self.added.unionByName(self.revise(target))
        )


def match_batch(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    change_marker: Column,
    include_target_only: bool = False,
) -> DataFrame:
    """Return one row per incoming key, with ``old`` and ``new`` structs and a ``changed`` flag.

    A struct is null if the key is missing from that side. A key has changed only if both
    ``change_marker`` values are non-null and differ. Unless ``include_target_only`` is set, target
    keys missing from the batch are dropped, before any shuffle if the batch is small. Rows with a
    null key column never match, and bypass the join to avoid skewing a single task.
    """
    require_same_columns(target.schema, incoming.schema)
    row_struct = F.struct(*target.columns)
    has_key = all_not_null(keys)
    old = target.filter(has_key).select(
        *keys, row_struct.alias("old"), change_marker.alias("old_marker")
    )
    new = incoming.select(
        *keys, row_struct.alias("new"), change_marker.alias("new_marker")
    )
    if not include_target_only:
        old = old.join(broadcast_if_small(new.select(*keys)), list(keys), "left_semi")
    pairs = new.filter(has_key).join(
        old, list(keys), "full" if include_target_only else "left"
    )
    is_changed = F.coalesce(F.col("old_marker") != F.col("new_marker"), F.lit(False))
    return union_all([pairs, new.filter(~has_key)]).select(
        "old", "new", is_changed.alias("changed")
    )


def build_change_set(
    pairs: DataFrame,
    replacement_rows: Column,
    keys: Sequence[str],
    target_filter: Column | None = None,
) -> ChangeSet:
    """Build a change set that replaces each pair's target row with ``replacement_rows``.

    Pairs where ``replacement_rows`` is null produce no change. ``target_filter`` distinguishes the
    target rows that were matched from other rows with the same key.
    """
    target_filter = F.lit(True) if target_filter is None else target_filter
    old_keys = [F.col("old")[key].alias(key) for key in keys]
    events = materialize(
        pairs.filter(replacement_rows.isNotNull()).select(
            *old_keys, replacement_rows.alias("_rows")
        )
    )
    replaced_keys = events.select(*keys).filter(all_not_null(keys))

    def remove_replaced_rows(target: DataFrame) -> DataFrame:
        unchanged = target.filter(target_filter).join(
            replaced_keys, list(keys), "left_anti"
        )
        return unchanged.unionByName(target.filter(~target_filter))

    return ChangeSet(
        events.select(F.inline("_rows")), replaced_keys, remove_replaced_rows
    )
