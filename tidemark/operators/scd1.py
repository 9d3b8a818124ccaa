"""SCD Type 1 tables: one row per key, overwritten when it changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import business_key
from tidemark.functions.metadata import (
    CREATED_AT,
    UPDATED_AT,
    WRITTEN_AT,
    with_metadata,
)
from tidemark.functions.times import TIMESTAMP_NTZ, TimeLike, time_literal, now
from tidemark.operators.matching import ChangeSet, match_batch, build_change_set
from tidemark.operators.rows import all_not_null
from tidemark.operators.screening import (
    IS_RELEVANT,
    key_timeline_window,
    deduplicate_by_key,
    screen_rows,
)
from tidemark.operators.skew import KeyHistogram
from tidemark.operators.spec import LINE_ID, TIME, LoadSpec
from tidemark.operators.versions import (
    IS_VERSION_START,
    filter_changed_rows,
    next_version_start,
)
from tidemark.sources.target import require_same_columns


def build_insert_rows(
    source: DataFrame, spec: LoadSpec, written_at: TimeLike | None = None
) -> DataFrame:
    """Project every source row to the Type 1 schema: surrogate key, columns and write time."""
    return _with_write_metadata(spec.prepare(source), spec, written_at).drop(
        TIME, LINE_ID
    )


def catch_up(
    stored: DataFrame | None,
    source: DataFrame,
    spec: LoadSpec,
    written_at: TimeLike | None = None,
) -> DataFrame:
    """Return ``stored`` with the changes from :func:`compute_pending_changes` applied."""
    return compute_pending_changes(stored, source, spec, written_at).applied_to(stored)


def compute_pending_changes(
    stored: DataFrame | None,
    source: DataFrame,
    spec: LoadSpec,
    written_at: TimeLike | None = None,
    census: KeyHistogram | None = None,
) -> ChangeSet:
    """Compute the changes from all batches in ``source``, which must be newer than those loaded.

    Each key keeps its latest change rather than its latest observation: a row whose hash matches
    the stored hash leaves the stored row untouched. If ``census``, a histogram of the source keys,
    is given, stored keys that are absent from the source are not shuffled.
    """
    keys, current_df = spec.key_columns, None
    if stored is not None:
        require_same_columns(stored.schema, build_insert_rows(source, spec).schema)
        current_df = stored.filter(all_not_null(keys)).select(*spec.deciding_columns)
        current_df = (
            current_df.filter(census.may_include_row()) if census else current_df
        )

    def flag_latest_changes(
        observations_df: DataFrame, keep_condition: Column
    ) -> DataFrame:
        flags = {
            IS_RELEVANT: F.col(IS_VERSION_START)
            & F.col(TIME).isNotNull()
            & next_version_start(spec).isNull(),
            "_replaces": F.first(TIME).over(key_timeline_window(spec)).isNull(),
        }
        return filter_changed_rows(observations_df, spec, keep_condition).withColumns(
            flags
        )

    prepared_df = spec.prepare(source)
    result = screen_rows(
        prepared_df,
        spec,
        flag_latest_changes,
        ["_replaces"],
        stored=current_df,
        census=census,
    )
    replaced_keys_df = result.decisions.filter("_replaces").select(*keys)
    return ChangeSet(
        _with_write_metadata(result.chosen, spec, written_at).drop(
            TIME, LINE_ID, "_replaces"
        ),
        None if stored is None else replaced_keys_df,
        lambda df: df.join(replaced_keys_df, keys, "left_anti"),
        result.rejected,
    )


def merge_batch(
    stored: DataFrame | None,
    batch: DataFrame,
    spec: LoadSpec,
    written_at: TimeLike | None = None,
) -> DataFrame:
    """Return ``stored`` with the changes from :func:`compute_batch_changes` applied."""
    return compute_batch_changes(stored, batch, spec, written_at).applied_to(stored)


def compute_batch_changes(
    stored: DataFrame | None,
    batch: DataFrame,
    spec: LoadSpec,
    written_at: TimeLike | None = None,
) -> ChangeSet:
    """Compute the changes from upserting one batch, using SQL ``MERGE`` null semantics.

    Unlike :func:`catch_up`, this rejects no rows: a new key is inserted regardless of its hash, a
    line with a null key is inserted on every load, and a null hash on either side means no change.
    """
    deduplicated_df = deduplicate_by_key(
        spec.prepare(batch), spec.key_columns, spec.rank()
    )
    incoming_df = _with_write_metadata(deduplicated_df, spec, written_at).drop(
        TIME, LINE_ID
    )
    if stored is None:
        return ChangeSet(incoming_df)
    joined_df = match_batch(
        stored, incoming_df, spec.key_columns, spec.change_marker(incoming_df)
    )
    should_write = F.col("old").isNull() | F.col("changed")
    return build_change_set(
        joined_df, F.when(should_write, F.array("new")), spec.key_columns
    )


def compute_upsert_changes(
    stored: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    change_marker: Column,
    *,
    written_at: TimeLike | None = None,
    time_type: str = TIMESTAMP_NTZ,
) -> ChangeSet:
    """Compute the changes from upserting ``source``, which must have one row per key.

    A key is updated if its ``change_marker`` differs. Inserts set ``meta_created_at``; updates
    preserve it and set ``meta_updated_at``.
    """
    run_time = time_literal(written_at or now(), time_type)
    incoming_df = with_metadata(
        source, {CREATED_AT: run_time, UPDATED_AT: time_literal(None, time_type)}
    )
    if stored is None:
        return ChangeSet(incoming_df)
    old, new = F.col("old"), F.col("new")
    updated = new.withField(CREATED_AT, old[CREATED_AT]).withField(UPDATED_AT, run_time)
    output_rows = F.when(old.isNull(), F.array(new)).when(
        F.col("changed"), F.array(updated)
    )
    return build_change_set(
        match_batch(stored, incoming_df, keys, change_marker), output_rows, keys
    )


def _with_write_metadata(
    prepared_df: DataFrame, spec: LoadSpec, written_at: TimeLike | None
) -> DataFrame:
    keys = spec.key_columns
    if spec.surrogate_key is not None:
        if len(keys) == 1:
            raise ValueError(
                "a single-column key needs no surrogate key; use the column itself"
            )
        prepared_df = prepared_df.select(
            business_key(keys).alias(spec.surrogate_key), "*"
        )
    if spec.stamp:
        dtype = prepared_df.schema[TIME].dataType
        prepared_df = with_metadata(
            prepared_df, {WRITTEN_AT: time_literal(written_at or now(), dtype)}
        )
    return prepared_df
