"""Load strategies: the operator each table uses and the partitions a load must rewrite."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame

from tidemark.functions.metadata import IS_CURRENT, VALID_FROM, VALID_TO
from tidemark.functions.times import TimeLike
from tidemark.operators import keyless, scd1, scd2
from tidemark.operators.batches import BATCH
from tidemark.operators.matching import ChangeSet
from tidemark.operators.repair import apply_revisions, select_revised_versions
from tidemark.operators.skew import KeyHistogram, broadcast_if_small
from tidemark.operators.spec import LINE_ID, TIME, LoadSpec, Versioning
from tidemark.sources.readers import create_literal_df
from tidemark.sources.target import (
    MAIN_TABLE,
    Target,
    Write,
    append,
    repartition_for_write,
    get_partition_values,
    require_partitioned_by_key,
)

QUARANTINE = "quarantine"
CURRENT = "current"

# Mutable rows are hash-partitioned by key into this many buckets, and a load rewrites only the
# buckets that contain an updated row. Large tables should use many more.
BUCKETS = 8

# The writes produced by a load, keyed by table name.
Writes = dict[str, Write]


def key_bucket_expr(key_columns: Sequence[str], num_buckets: int) -> str:
    """Return a partition expression that distributes keys evenly across hash buckets."""
    if num_buckets < 1:
        raise ValueError("buckets must be at least 1")
    return f"'{CURRENT}-' || pmod(hash({', '.join(f'`{key}`' for key in key_columns)}), {num_buckets})"


def build_change_writes(
    target: Target,
    changes: ChangeSet,
    partition_expr: str,
    key_partition_expr: str | None = None,
) -> Writes:
    """Build writes that append new rows and rewrite only the partitions with updated rows.

    ``key_partition_expr`` derives a mutable row's partition from its key alone, for cases where
    ``partition_expr`` needs other columns. Existing rows are copied without a shuffle.
    """
    updated_keys_df = changes.revised_keys
    affected_partitions = (
        ()
        if updated_keys_df is None
        else get_partition_values(updated_keys_df, key_partition_expr or partition_expr)
    )
    repartitioned_changes = replace(
        changes, added=repartition_for_write(changes.added, partition_expr)
    )
    merged_df = repartitioned_changes.applied_to(
        target.stored(MAIN_TABLE, affected_partitions)
    )
    writes = {
        MAIN_TABLE: Write(
            merged_df, partition_expr, affected_partitions, rebalance=False
        )
    }
    return (
        writes
        if changes.rejected is None
        else writes | {QUARANTINE: append(changes.rejected)}
    )


def current_partitions(target: Target) -> list[str]:
    """Return the partitions holding a history table's current rows, the only ones a load needs."""
    return [name for name in target.partitions() if name.startswith(CURRENT)]


@dataclass(frozen=True)
class LoadInput:
    """The source ``rows`` for consecutive ``batches``, and the write timestamp to record.

    ``census`` is an optional key histogram covering at least the keys in these rows.
    """

    rows: DataFrame
    batches: Sequence[TimeLike]
    written_at: TimeLike
    census: KeyHistogram | None = None


@dataclass(frozen=True)
class LoadStrategy(ABC):
    """Base class for strategies that incrementally load a table from a source."""

    spec: LoadSpec

    keyed: ClassVar[bool] = False

    def __post_init__(self) -> None:
        if self.keyed:
            self.spec.require("keys")

    @property
    @abstractmethod
    def layout(self) -> str | None:
        """The column or expression that the table is partitioned by."""

    @property
    def detects_deletions(self) -> bool:
        """Whether an absent key closes its version, in which case even rows with no hash matter."""
        return False

    @abstractmethod
    def shape(self, source_df: DataFrame) -> DataFrame:
        """Return an unevaluated DataFrame with the target schema."""

    @abstractmethod
    def catch_up(self, target: Target, load_input: LoadInput) -> Writes:
        """Return the writes for batches newer than any already loaded into ``target``."""

    def merge(self, target: Target, load_input: LoadInput) -> Writes:
        """Return the writes for a single batch, whether or not it was loaded before."""
        return self.catch_up(target, load_input)

    def _current(self, target: Target) -> DataFrame | None:
        return target.stored(MAIN_TABLE, current_partitions(target))


@dataclass(frozen=True)
class Type1(LoadStrategy):
    """SCD Type 1: one row per key, overwritten on change.

    Partitioned by ``partition_by`` (an expression over key columns) or hashed into ``buckets``.
    """

    partition_by: str | None = None
    buckets: int = BUCKETS

    keyed: ClassVar[bool] = True

    @property
    def layout(self) -> str:
        return self.partition_by or key_bucket_expr(self.spec.key_columns, self.buckets)

    def shape(self, source_df: DataFrame) -> DataFrame:
        inserts_df = scd1.build_insert_rows(source_df, self.spec)
        require_partitioned_by_key(
            inserts_df.select(*self.spec.key_columns), self.partition_by
        )
        return inserts_df

    def catch_up(self, target: Target, load_input: LoadInput) -> Writes:
        changes = scd1.compute_pending_changes(
            target.stored(),
            load_input.rows,
            self.spec,
            load_input.written_at,
            load_input.census,
        )
        return build_change_writes(target, changes, self.layout)

    def merge(self, target: Target, load_input: LoadInput) -> Writes:
        changes = scd1.compute_batch_changes(
            target.stored(), load_input.rows, self.spec, load_input.written_at
        )
        return build_change_writes(target, changes, self.layout)


@dataclass(frozen=True)
class Type2(LoadStrategy):
    """SCD Type 2: one row per version of a key, with soft deletes if enabled in ``versioning``.

    Current versions are hashed into ``buckets``; expired versions are partitioned by end month.
    """

    versioning: Versioning = Versioning()
    buckets: int = BUCKETS

    keyed: ClassVar[bool] = True

    @property
    def layout(self) -> str:
        return (
            f"if({IS_CURRENT} = 1, {self._by_key}, left(string(date({VALID_TO})), 7))"
        )

    @property
    def detects_deletions(self) -> bool:
        return self.versioning.deletes is not None

    @property
    def _by_key(self) -> str:
        return key_bucket_expr(self.spec.key_columns, self.buckets)

    def shape(self, source_df: DataFrame) -> DataFrame:
        return scd2.build_open_versions(source_df, self.spec, self.versioning)

    def catch_up(self, target: Target, load_input: LoadInput) -> Writes:
        schema = f"{BATCH} {self.spec.batch_type(load_input.rows)}"
        changes = scd2.pending_changes(
            self._current(target),
            load_input.rows,
            self.spec,
            self.versioning,
            written_at=load_input.written_at,
            calendar=create_literal_df(
                target.spark, [[batch] for batch in load_input.batches], schema
            ),
            census=load_input.census,
        )
        return build_change_writes(target, changes, self.layout, self._by_key)

    def merge(self, target: Target, load_input: LoadInput) -> Writes:
        changes = scd2.batch_changes(
            self._current(target),
            load_input.rows,
            self.spec,
            self.versioning,
            batch_time=load_input.batches[-1],
            written_at=load_input.written_at,
        )
        return build_change_writes(target, changes, self.layout, self._by_key)

    def revise(self, target: Target, revisions_df: DataFrame) -> Write:
        """Return a write that applies revisions, rewriting only the affected partitions."""
        old_df = select_revised_versions(revisions_df, "old")
        new_df = select_revised_versions(revisions_df, "new")
        return target.rewrite(
            lambda existing_df: apply_revisions(existing_df, revisions_df, self.spec),
            old_df.unionByName(new_df),
            self.layout,
        )


@dataclass(frozen=True)
class SnapshotLog(LoadStrategy):
    """Retains every full snapshot of a keyless feed, flagging only the latest as current."""

    meta_prefix: str = keyless.META_PREFIX

    @property
    def layout(self) -> str:
        return f"if({IS_CURRENT} = 1, '{CURRENT}', 'retired')"

    def shape(self, source_df: DataFrame) -> DataFrame:
        return keyless.append_snapshots(
            None, source_df, self.spec, meta_prefix=self.meta_prefix
        )

    def catch_up(self, target: Target, load_input: LoadInput) -> Writes:
        snapshots_df = keyless.append_snapshots(
            self._current(target),
            load_input.rows,
            self.spec,
            latest=load_input.batches[-1],
            written_at=load_input.written_at,
            meta_prefix=self.meta_prefix,
        )
        return {
            MAIN_TABLE: Write(
                snapshots_df, self.layout, replaces=[CURRENT], rebalance=False
            )
        }


@dataclass(frozen=True)
class AppendOnly(LoadStrategy):
    """Appends batches without reading or modifying existing rows."""

    partition_by: str | None = None

    @property
    def layout(self) -> str | None:
        return self.partition_by

    def shape(self, source_df: DataFrame) -> DataFrame:
        return keyless.build_append_only_rows(source_df, self.spec)

    def catch_up(self, target: Target, load_input: LoadInput) -> Writes:
        inserts_df = keyless.build_append_only_rows(
            load_input.rows, self.spec, load_input.written_at
        )
        return {MAIN_TABLE: append(inserts_df, self.partition_by)}


@dataclass(frozen=True)
class ContentHistory(LoadStrategy):
    """A keyless history that identifies rows by content and adds a version per occurrence.

    A row that stops appearing in the source stays current indefinitely. Current rows are therefore
    partitioned by start month, and only partitions with a key in the batch are rewritten.
    """

    versioning: Versioning = Versioning(bounds="half_open")
    meta_prefix: str = keyless.META_PREFIX

    @property
    def layout(self) -> str:
        month_expr = f"left(string(date({VALID_FROM})), 7)"
        return f"if({IS_CURRENT} = 1, '{CURRENT}-' || {month_expr}, 'retired')"

    def shape(self, source_df: DataFrame) -> DataFrame:
        return self._sightings(source_df).drop(TIME, LINE_ID)

    def catch_up(self, target: Target, load_input: LoadInput) -> Writes:
        incoming_df = self._sightings(load_input.rows, load_input.written_at)
        join_key = self.spec.surrogate_key
        affected_partitions = ()
        if (current_df := self._current(target)) is not None:
            incoming_keys_df = broadcast_if_small(
                incoming_df.select(join_key).distinct()
            )
            affected_partitions = get_partition_values(
                current_df.join(incoming_keys_df, join_key, "left_semi"), self.layout
            )
        existing_df = target.stored(MAIN_TABLE, affected_partitions)
        history_df = keyless.append_versions(
            existing_df, incoming_df, self.spec, self.versioning
        )
        return {
            MAIN_TABLE: Write(
                history_df, self.layout, affected_partitions, rebalance=False
            )
        }

    def _sightings(
        self, source_df: DataFrame, written_at: TimeLike | None = None
    ) -> DataFrame:
        return keyless.key_by_content(
            source_df, self.spec, self.versioning, written_at, self.meta_prefix
        )


@dataclass(frozen=True)
class LoadHistory(LoadStrategy):
    """A keyless history in which a row's identity includes its load.

    Nearly all rows stay current, as only a replay of a row's own batch can supersede it. The table
    is therefore partitioned by an expression over ``meta_valid_from`` instead of the current flag.
    """

    versioning: Versioning = Versioning()
    partition_by: str = "to_date(meta_valid_from)"

    @property
    def layout(self) -> str:
        return self.partition_by

    def shape(self, source_df: DataFrame) -> DataFrame:
        return keyless.key_by_load(source_df, self.spec, self.versioning).drop(
            TIME, LINE_ID
        )

    def catch_up(self, target: Target, load_input: LoadInput) -> Writes:
        spec, versioning = self.spec, self.versioning
        incoming_df = keyless.key_by_load(
            load_input.rows, spec, versioning, load_input.written_at
        )
        write = target.rewrite(
            lambda existing_df: keyless.append_versions(
                existing_df, incoming_df, spec, versioning
            ),
            incoming_df,
            self.partition_by,
        )
        return {MAIN_TABLE: write}
