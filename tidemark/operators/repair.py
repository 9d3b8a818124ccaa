"""Merge late-arriving rows into an SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import null_safe_comparison_key
from tidemark.functions.metadata import IS_CURRENT, VALID_FROM, VALID_TO, WRITTEN_AT
from tidemark.functions.times import OPEN_END, TimeLike, time_literal
from tidemark.operators import scd2
from tidemark.operators.batches import BATCH, collect_time_aggregate
from tidemark.operators.changes import join_old_and_new
from tidemark.operators.skew import salted_join
from tidemark.operators.spec import LINE_ID, LoadSpec, Versioning, normalize_names
from tidemark.sources.scratch import materialize
from tidemark.sources.target import require_same_columns


def find_revisions(
    target: DataFrame,
    source: DataFrame,
    late_rows: DataFrame,
    spec: LoadSpec,
    versioning: Versioning,
    *,
    written_at: TimeLike | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Compute the changes needed for ``target`` to match the history built from ``source``.

    ``source`` must include ``late_rows``. A late row can split a version, turning a previously
    unchanged row into a new version. The affected keys are therefore rolled back to the earliest
    late batch and replayed; older rows and versions are untouched. With delete detection, which
    requires ``calendar``, all keys are rolled back if an entire snapshot arrived late.

    Returns the key, the time column, ``action`` (insert, update or delete) and the structs
    ``old`` and ``new`` for versions that differ in any column other than the write time.
    """
    source_keys = list(normalize_names(spec.keys))
    if set(source_keys) & set(spec.projection.expressions):
        raise ValueError("repairs need keys that the projection leaves as they are")
    delete_policy = versioning.deletes
    if delete_policy and (calendar is None or delete_policy.guard != "none"):
        raise ValueError(
            "repairing deletions needs a calendar, and no write-time guard"
        )

    # At day grain the cutoff is midnight, the only point at which a deleted version can be
    # distinguished from a superseded one.
    batch_type = spec.batch_type(source)
    replay_from = collect_time_aggregate(
        late_rows, versioning.start(F.min(spec.source_batch(late_rows)), batch_type)
    )
    replay_rows, affected_versions = (
        source.filter(
            spec.source_batch(source) >= time_literal(replay_from, batch_type)
        ),
        target,
    )
    if not (delete_policy and _has_whole_batch(late_rows, replay_rows, spec)):
        affected_keys = materialize(late_rows.select(*source_keys).dropna().distinct())
        affected_versions = target.join(
            affected_keys.toDF(*spec.key_columns), spec.key_columns, "left_semi"
        )
        replay_rows = salted_join(replay_rows, affected_keys, source_keys, "left_semi")
    if delete_policy:
        calendar = calendar.filter(
            F.col(BATCH) >= time_literal(replay_from, batch_type)
        )
    affected_versions, rolled_back = _roll_back_history(
        affected_versions, replay_from, spec, versioning
    )
    rebuilt = scd2.catch_up(
        rolled_back,
        replay_rows,
        spec,
        versioning,
        written_at=written_at,
        calendar=calendar,
    )
    require_same_columns(target.schema, rebuilt.schema)

    comparison_key = null_safe_comparison_key(
        target, target.drop(WRITTEN_AT).columns
    ).alias("_content")
    old, new = (
        df.select(*target.columns, comparison_key)
        for df in (affected_versions, rebuilt)
    )
    pairs = join_old_and_new(old, new, _version_id_columns(spec))
    action = F.when(F.col("old").isNull(), "insert").when(
        F.col("new").isNull(), "delete"
    )
    revisions = pairs.filter(
        ~F.col("old._content").eqNullSafe(F.col("new._content"))
    ).select(
        *_version_id_columns(spec),
        action.otherwise("update").alias("action"),
        *[F.col(side).dropFields("_content").alias(side) for side in ("old", "new")],
    )
    return materialize(revisions, keep=True)


def select_revised_versions(revisions: DataFrame, side: str) -> DataFrame:
    """Select the ``old`` or ``new`` versions from the output of :func:`find_revisions`."""
    return revisions.filter(F.col(side).isNotNull()).select(f"{side}.*")


def apply_revisions(
    target: DataFrame | None, revisions: DataFrame, spec: LoadSpec
) -> DataFrame:
    """Return ``target`` with the output of :func:`find_revisions` applied."""
    new_versions = select_revised_versions(revisions, "new")
    if target is None:
        return new_versions
    join_keys = _version_id_columns(spec)
    return new_versions.unionByName(
        target.join(revisions.select(*join_keys), join_keys, "left_anti")
    )


def _roll_back_history(
    history: DataFrame,
    replay_from: TimeLike | None,
    spec: LoadSpec,
    versioning: Versioning,
) -> tuple[DataFrame, DataFrame]:
    """Return the versions a replay can affect, and their state just before ``replay_from``."""
    dtype = history.schema[VALID_TO].dataType.simpleString()
    time_column = _version_id_columns(spec)[-1]
    cutoff = time_literal(replay_from, dtype)
    history = history.dropna(subset=spec.key_columns)
    valid_to = F.col(VALID_TO)
    key_window = Window.partitionBy(*spec.key_columns).orderBy(time_column)
    if delete_policy := versioning.deletes:
        was_superseded = valid_to.eqNullSafe(
            versioning.end(F.lead(VALID_FROM).over(key_window))
        )
        was_open = was_superseded | (valid_to >= delete_policy.end(cutoff))
    else:
        history = history.filter(
            valid_to >= versioning.end(versioning.start(cutoff, dtype))
        )
        was_open = F.lit(True)
    is_before_cutoff = F.col(time_column).cast(dtype) < cutoff
    is_superseded_before_cutoff = F.lead(is_before_cutoff, 1, False).over(key_window)
    flagged = history.withColumns(
        {"_was_open": was_open, "_is_final": is_superseded_before_cutoff}
    )
    affected_versions = materialize(flagged.filter(~F.col("_is_final")))
    restored_valid_to = F.when(
        F.col("_was_open"), time_literal(OPEN_END, dtype)
    ).otherwise(valid_to)
    rolled_back = affected_versions.filter(is_before_cutoff).withColumns(
        {VALID_TO: restored_valid_to, IS_CURRENT: F.lit(1)}
    )
    return affected_versions.select(*history.columns), rolled_back.select(
        *history.columns
    )


def _has_whole_batch(late_rows: DataFrame, source: DataFrame, spec: LoadSpec) -> bool:
    def count_lines_per_batch(df: DataFrame) -> DataFrame:
        prepared = spec.prepare(df.select(*source.columns))
        return prepared.groupBy(spec.batch()).agg(F.count_distinct(LINE_ID))

    return (
        not count_lines_per_batch(late_rows)
        .intersect(count_lines_per_batch(source))
        .isEmpty()
    )


def _version_id_columns(spec: LoadSpec) -> list[str]:
    return [*spec.key_columns, *spec.projection.renamed(spec.time_column)]
