"""SCD Type 2 history tables: one row per version of a key, each with a validity interval.

A history table contains the surrogate key (if any), the projected source columns,
``meta_exec_date`` (if ``spec.stamp`` is set), ``meta_valid_from``, ``meta_valid_to`` and
``meta_is_current``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import version_key
from tidemark.functions.metadata import (
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    WRITTEN_AT,
    is_current,
    require_no_column_conflicts,
)
from tidemark.functions.times import OPEN_END, TimeLike, time_literal, now
from tidemark.operators.batches import BATCH
from tidemark.operators.matching import ChangeSet, match_batch, build_change_set
from tidemark.operators.rows import all_not_null
from tidemark.operators.screening import (
    IS_RELEVANT,
    select_candidates,
    key_timeline_window,
    deduplicate_by_key,
    screen_rows,
    build_observations,
)
from tidemark.operators.skew import KeyHistogram
from tidemark.operators.spec import LINE_ID, TIME, LoadSpec, Names, Versioning
from tidemark.operators.versions import (
    IS_REVISED,
    IS_VERSION_START,
    WriteTime,
    find_versions,
    write_time,
)
from tidemark.sources.target import require_same_columns


def build_open_versions(
    source: DataFrame,
    spec: LoadSpec,
    versioning: Versioning,
    written_at: WriteTime | None = None,
) -> DataFrame:
    """Convert every source row to a newly inserted, open version."""
    return _to_open_versions(
        spec.prepare(source), spec, versioning, written_at or now()
    )


def build_history(
    source: DataFrame,
    spec: LoadSpec,
    versioning: Versioning,
    *,
    written_at: WriteTime | None = None,
    calendar: DataFrame | None = None,
    overwritten: Names = (),
) -> DataFrame:
    """Build the full history from scratch, as if every batch of ``source`` were loaded in order.

    Args:
        calendar: All snapshots, needed when some are empty and so missing from ``source``.
            Snapshots flagged ``is_partial`` apply inserts and updates, but no deletes.
        overwritten: Type 1 columns, which hold the key's latest value in all its versions.
    """
    prepared_df = spec.prepare(source)
    observations_df = build_observations(
        select_candidates(
            prepared_df, spec, keep_unhashed=versioning.deletes is not None
        ),
        spec,
    )
    if type1_columns := spec.projection.renamed(overwritten):
        unbounded_window = key_timeline_window(spec).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        observations_df = observations_df.withColumns(
            {name: F.last(name).over(unbounded_window) for name in type1_columns}
        )
    calendar = _distinct_batches(source, spec) if calendar is None else calendar
    versions_df = find_versions(
        observations_df, spec, versioning, written_at or now(), calendar
    )
    return versions_df.select(*_history_columns(prepared_df, spec))


def catch_up(
    stored: DataFrame | None,
    source: DataFrame,
    spec: LoadSpec,
    versioning: Versioning,
    **options,
) -> DataFrame:
    """Return ``stored`` with :func:`pending_changes` applied, forwarding ``options`` to it."""
    return pending_changes(stored, source, spec, versioning, **options).applied_to(
        stored
    )


def pending_changes(
    stored: DataFrame | None,
    source: DataFrame,
    spec: LoadSpec,
    versioning: Versioning,
    *,
    written_at: WriteTime | None = None,
    calendar: DataFrame | None = None,
    census: KeyHistogram | None = None,
) -> ChangeSet:
    """Compute the changes from all batches in ``source``, which must be newer than those loaded.

    Change detection uses only keys and hashes. Full rows are never windowed, and are not shuffled
    when there are few changes. Superseded versions are never modified and may be omitted from
    ``stored``. If ``census``, a histogram of the source keys, is given, stored keys that are absent
    from the source are shuffled only when their absence implies a delete.
    """
    prepared_df = spec.prepare(source)
    is_snapshot = versioning.deletes is not None
    keys = spec.key_columns
    metadata_columns = _metadata_columns(spec)
    calendar = _distinct_batches(source, spec) if calendar is None else calendar

    current_df, is_updatable = None, _is_updatable(spec)
    if stored is not None:
        require_same_columns(
            stored.schema, build_open_versions(source, spec, versioning).schema
        )
        current_df = (
            stored.filter(is_updatable)
            .select(*spec.deciding_columns, *metadata_columns)
            .drop(IS_CURRENT)
        )
        if census and not is_snapshot:
            current_df = current_df.filter(census.may_include_row())

    def flag_versions_to_write(
        observations_df: DataFrame, keep_condition: Column
    ) -> DataFrame:
        versions_df = find_versions(
            observations_df,
            spec,
            versioning,
            written_at or now(),
            calendar,
            current_df,
            keep_condition,
        )
        should_write = F.col(IS_REVISED) | F.col(TIME).isNotNull()
        return versions_df.withColumn(
            IS_RELEVANT, F.col(IS_VERSION_START) & should_write
        )

    options = {"stored": current_df, "census": census, "keep_unhashed": is_snapshot}
    result = screen_rows(
        prepared_df, spec, flag_versions_to_write, metadata_columns, **options
    )
    expired_df = result.decisions.filter(F.col(TIME).isNull())
    updates_df = expired_df.select(*keys, F.struct(*metadata_columns).alias("_ending"))

    def expire_versions(df: DataFrame) -> DataFrame:
        updated_metadata = {
            name: F.coalesce(F.col("_ending")[name], name) for name in metadata_columns
        }
        merged_df = (
            df.filter(is_updatable)
            .join(updates_df, keys, "left")
            .withColumns(updated_metadata)
        )
        return merged_df.drop("_ending").unionByName(df.filter(~is_updatable))

    inserts_df = result.chosen.select(*_history_columns(prepared_df, spec))
    return ChangeSet(
        inserts_df,
        None if stored is None else updates_df,
        expire_versions,
        result.rejected,
    )


def merge_batch(
    stored: DataFrame | None,
    batch: DataFrame,
    spec: LoadSpec,
    versioning: Versioning,
    **options,
) -> DataFrame:
    """Return ``stored`` with :func:`batch_changes` applied, forwarding ``options`` to it."""
    return batch_changes(stored, batch, spec, versioning, **options).applied_to(stored)


def batch_changes(
    stored: DataFrame | None,
    batch: DataFrame,
    spec: LoadSpec,
    versioning: Versioning,
    *,
    batch_time: TimeLike | None = None,
    written_at: WriteTime | None = None,
) -> ChangeSet:
    """Compute the changes from merging one batch, using SQL ``MERGE`` null semantics.

    Unlike :func:`catch_up`, this rejects no rows: a new key is inserted regardless of its hash, a
    line with a null key is inserted on every load, and a null hash on either side means no change.
    ``batch_time`` timestamps deletes, since an empty snapshot has no row to take the time from.
    """
    written_at = written_at or now()
    deduplicated_df = deduplicate_by_key(
        spec.prepare(batch), spec.key_columns, spec.rank()
    )
    incoming_df = _to_open_versions(deduplicated_df, spec, versioning, written_at)
    if stored is None:
        return ChangeSet(incoming_df)

    change_marker = spec.change_marker(incoming_df)
    is_updatable = _is_updatable(spec)
    deletes = versioning.deletes
    joined_df = match_batch(
        stored.filter(is_updatable),
        incoming_df,
        spec.key_columns,
        change_marker,
        bool(deletes),
    )
    old, new = F.col("old"), F.col("new")
    is_open = old[VALID_TO] == OPEN_END
    non_current = old.withField(IS_CURRENT, F.lit(0))
    superseded = non_current.withField(VALID_TO, versioning.end(new[VALID_FROM]))

    output_rows = F.when(old.isNull(), F.array(new))
    output_rows = output_rows.when(is_open & F.col("changed"), F.array(superseded, new))
    if deletes:
        if batch_time is None:
            raise ValueError("deleting requires batch_time")
        dtype = spec.time_type(batch)
        snapshot_time = time_literal(batch_time, dtype)
        should_delete = is_open & new.isNull()
        if deletes.guard == "write_time":
            spec.require("stamp")
            should_delete &= old[WRITTEN_AT] < snapshot_time
        deleted = old.withField(VALID_TO, deletes.end(snapshot_time))
        if spec.stamp:
            deleted = deleted.withField(
                WRITTEN_AT, write_time(written_at, snapshot_time, dtype)
            )
        output_rows = output_rows.when(should_delete, F.array(deleted))
        if deletes.on_return == "reopen":
            output_rows = output_rows.when(
                ~is_open & new.isNotNull(), F.array(non_current, new)
            )
    return build_change_set(joined_df, output_rows, spec.key_columns, is_updatable)


def _is_updatable(spec: LoadSpec) -> Column:
    """Return a condition matching current versions with non-null keys.

    Superseded versions are immutable, and a batch can neither match nor delete a null key.
    """
    return is_current() & all_not_null(spec.key_columns)


def _distinct_batches(source: DataFrame, spec: LoadSpec) -> DataFrame:
    return source.select(spec.source_batch(source).alias(BATCH)).dropna().distinct()


def _metadata_columns(spec: LoadSpec) -> list[str]:
    return [WRITTEN_AT] * spec.stamp + [VALID_FROM, VALID_TO, IS_CURRENT]


def _history_columns(prepared_df: DataFrame, spec: LoadSpec) -> list[Column | str]:
    require_no_column_conflicts(
        prepared_df, [WRITTEN_AT, VALID_FROM, VALID_TO, IS_CURRENT]
    )
    columns = [*prepared_df.drop(TIME, LINE_ID).columns, *_metadata_columns(spec)]
    if spec.surrogate_key is None:
        return columns
    return [
        version_key(spec.key_columns, F.col(VALID_FROM)).alias(spec.surrogate_key),
        *columns,
    ]


def _to_open_versions(
    prepared_df: DataFrame,
    spec: LoadSpec,
    versioning: Versioning,
    written_at: WriteTime,
) -> DataFrame:
    dtype = prepared_df.schema[TIME].dataType.simpleString()
    metadata = {
        WRITTEN_AT: write_time(written_at, F.col(TIME), dtype),
        VALID_FROM: versioning.start(F.col(TIME), dtype),
        VALID_TO: time_literal(OPEN_END, dtype),
        IS_CURRENT: F.lit(1),
    }
    return prepared_df.withColumns(metadata).select(
        *_history_columns(prepared_df, spec)
    )
