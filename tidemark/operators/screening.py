"""Validate and deduplicate the rows of a batch, recording a reason for each rejection.

All functions expect rows prepared by :meth:`LoadSpec.prepare`. In a full snapshot, a row with a
null hash still shows that its key is present; set ``keep_unhashed`` to accept such rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.keys import row_hash
from tidemark.operators.rows import all_not_null, latest_per_key, union_all
from tidemark.operators.skew import (
    KeyHistogram,
    salted_join,
    take_census,
    deduplicate_skewed_keys,
)
from tidemark.operators.spec import LINE_ID, TIME, LoadSpec
from tidemark.sources.scratch import materialize

NEXT_SEEN_BATCH = "_seen_again"
IS_REPEAT = "_repeats"
IS_RELEVANT = "_matters"
_HAS_CONFLICT = "_contested"


class DuplicateKeyError(ValueError):
    """Raised when multiple rows share a key and there is no tiebreaker."""


class ScreeningResult(NamedTuple):
    """Result of :func:`screen_rows`: narrow ``decisions`` and the full chosen and rejected rows."""

    decisions: DataFrame
    chosen: DataFrame
    rejected: DataFrame


def select_accepted_rows(
    rows: DataFrame, spec: LoadSpec, keep_unhashed: bool = False
) -> DataFrame:
    """Return the highest-ranked line per key and batch, among those with a key and a hash."""
    valid_df = rows.filter(_is_valid_row(rows, spec, keep_unhashed))
    return latest_per_key(valid_df, [*spec.key_columns, spec.batch()], [spec.rank()])


def select_candidates(
    rows: DataFrame, spec: LoadSpec, keep_unhashed: bool = False
) -> DataFrame:
    """Return the valid rows, with skewed keys already deduplicated to the latest row per batch."""
    valid_df = rows.filter(_is_valid_row(rows, spec, keep_unhashed))
    return deduplicate_skewed_keys(
        valid_df, spec.key_columns, spec.batch(), [TIME, LINE_ID]
    )


def build_observations(
    rows: DataFrame, spec: LoadSpec, stored: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the output of :func:`select_candidates` to one observation per key and batch.

    The result is partitioned by key, so :func:`key_timeline_window` needs no further shuffle.
    ``NEXT_SEEN_BATCH`` is the next batch containing the key. ``IS_REPEAT`` is the previous such
    batch if the row is known to be unchanged, which is enough to drop most rows of a snapshot feed.
    ``stored`` rows, one per key, have a null time and sort first.
    """
    keys = spec.key_columns
    batch = spec.batch()
    change_marker = spec.change_marker(rows)
    events_df = rows if stored is None else union_all([rows, stored])
    window = Window.partitionBy(*keys).orderBy(TIME, LINE_ID)
    previous_batch = F.lag(batch).over(window)
    is_unchanged = (previous_batch < batch) & change_marker.eqNullSafe(
        F.lag(change_marker).over(window)
    )
    # Repartition explicitly so that Spark can reuse one shuffle for all consumers of the result.
    partitioned_df = events_df.repartition(*keys).withColumns(
        {
            NEXT_SEEN_BATCH: F.lead(batch).over(window),
            IS_REPEAT: F.when(is_unchanged, previous_batch),
            _HAS_CONFLICT: previous_batch == batch,
        }
    )
    return partitioned_df.filter(
        F.coalesce(F.col(NEXT_SEEN_BATCH) > batch, F.lit(True))
    )


def key_timeline_window(spec: LoadSpec) -> WindowSpec:
    """Return a time-ordered window over each key's observations (at most one per batch)."""
    return Window.partitionBy(*spec.key_columns).orderBy(TIME)


def next_observation(condition: str, columns: Sequence[str], spec: LoadSpec) -> Column:
    """Return a struct of ``columns`` from the key's next observation matching SQL ``condition``."""
    observation_sql = f"if({condition}, struct({', '.join(columns)}), NULL)"
    return F.expr(f"lead({observation_sql}) IGNORE NULLS").over(
        key_timeline_window(spec)
    )


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Return the highest-ranked line for each key.

    Null keys never match each other, so each line with a null key is kept once.
    """
    return latest_per_key(rows, [*keys, F.when(~all_not_null(keys), rank)], [rank])


def find_rejected_lines(
    rows: DataFrame, spec: LoadSpec, keep_unhashed: bool = False
) -> DataFrame:
    """Return one row for each line that :func:`select_accepted_rows` drops or deduplicates.

    The ``line`` struct holds the line's columns. ``reason`` is the first match among ``null_key``,
    ``null_time``, ``null_line_id``, ``null_hash``, ``outranked`` and ``copy``. ``rejected_rows``
    counts the dropped rows, so accepted and rejected counts reconcile with the input. Only keys
    duplicated within a batch are joined back to the full rows.
    """
    duplicate_keys_df = materialize(
        _find_duplicate_keys(
            rows.filter(_is_valid_row(rows, spec, keep_unhashed)), spec
        )
    )
    best_ranks_df = duplicate_keys_df.withColumn("_decision", F.lit(None).cast("int"))
    return _format_rejections(
        _with_rejection_reason(rows, spec, keep_unhashed, best_ranks_df)
    )


def set_aside(rows: DataFrame, reason: str) -> DataFrame:
    """Reject all ``rows`` with ``reason``, in the output schema of :func:`find_rejected_lines`."""
    rejection_columns = {"_reason": F.lit(reason), "_decision": F.lit(None).cast("int")}
    return _format_rejections(
        _group_by_line(rows.withColumns(rejection_columns), rows, [])
    )


def screen_rows(
    rows: DataFrame,
    spec: LoadSpec,
    decision_fn: Callable[[DataFrame, Column], DataFrame],
    decision_columns: Sequence[str],
    *,
    stored: DataFrame | None = None,
    census: KeyHistogram | None = None,
    keep_unhashed: bool = False,
) -> ScreeningResult:
    """Select the rows to store and those to reject (see :func:`find_rejected_lines`) in two passes.

    The first pass sorts only keys and change markers. ``decision_fn`` receives their observations
    from :func:`build_observations` and a condition matching keys that may be duplicated within a
    batch. It must return the rows matching that condition plus the relevant rows, which have
    ``IS_RELEVANT`` set and carry ``decision_columns``. The second pass joins both sets back to the
    full rows.
    """
    keys = spec.key_columns
    census = census or take_census(rows, keys)[0]
    narrow_columns = [*spec.deciding_columns, TIME, LINE_ID]
    valid_df = rows.filter(_is_valid_row(rows, spec, keep_unhashed)).select(
        *narrow_columns
    )
    observations_df = build_observations(
        deduplicate_skewed_keys(valid_df, keys, spec.batch(), [TIME, LINE_ID], census),
        spec,
        stored,
    )
    skewed_keys = census.hot_keys()
    may_have_duplicates = F.col(_HAS_CONFLICT) | (
        skewed_keys.include_row() if skewed_keys else F.lit(False)
    )
    decision = F.when(F.col(IS_RELEVANT), F.struct(*decision_columns)).alias(
        "_decision"
    )
    selected_df = decision_fn(observations_df, may_have_duplicates).filter(
        F.col(IS_RELEVANT) | may_have_duplicates
    )
    decisions_df = materialize(selected_df.select(*narrow_columns, decision))

    best_ranks_df = decisions_df.filter(F.col(TIME).isNotNull()).select(
        *keys, spec.batch().alias("_batch"), spec.rank().alias("_best"), "_decision"
    )
    lines_df = materialize(
        _with_rejection_reason(rows, spec, keep_unhashed, best_ranks_df, census)
    )
    has_decision = F.col("_decision").isNotNull()
    chosen_df = lines_df.filter(has_decision & (F.col("_reason") == "copy"))
    return ScreeningResult(
        decisions_df.filter(has_decision).select(*keys, TIME, "_decision.*"),
        chosen_df.select("_row.*", TIME, LINE_ID, "_decision.*"),
        _format_rejections(lines_df),
    )


def assert_unique_keys(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` on duplicate ``keys``, ignoring keys that contain a null."""
    counts_df = (
        rows.filter(all_not_null(keys)).groupBy(*keys).agg(F.count("*").alias("_rows"))
    )
    if duplicate := counts_df.filter(F.col("_rows") > 1).first():
        raise DuplicateKeyError(f"{duplicate[-1]} rows share the key {duplicate[:-1]}")


def _is_valid_row(rows: DataFrame, spec: LoadSpec, keep_unhashed: bool) -> Column:
    has_required_fields = all_not_null(
        [*spec.key_columns, TIME] + [LINE_ID] * bool(spec.line_id)
    )
    return (
        has_required_fields
        if keep_unhashed
        else has_required_fields & spec.change_marker(rows).isNotNull()
    )


def _with_rejection_reason(
    rows: DataFrame,
    spec: LoadSpec,
    keep_unhashed: bool,
    best_ranks_df: DataFrame,
    census: KeyHistogram | None = None,
) -> DataFrame:
    """Return the lines that are invalid or match ``best_ranks_df``, each with a ``_reason``.

    ``best_ranks_df`` has one row per key and batch, holding the ``_best`` rank. For the line with
    that rank, only duplicate copies are rejected. ``_decision`` is null if the row only flags
    possible duplicates.
    """
    reason = (
        F.when(~all_not_null(spec.key_columns), "null_key")
        .when(F.col(TIME).isNull(), "null_time")
        .when(F.col(LINE_ID).isNull(), "null_line_id")
        .when(~_is_valid_row(rows, spec, keep_unhashed), "null_hash")
        .when(spec.rank() < F.col("_best"), "outranked")
        .when(F.col("_best").isNotNull(), "copy")
    )
    batched_df = rows.withColumn("_batch", spec.batch())
    joined_df = salted_join(
        batched_df, best_ranks_df, [*spec.key_columns, "_batch"], "left", census
    )
    classified_df = joined_df.withColumn("_reason", reason).filter(
        F.col("_reason").isNotNull()
    )
    return _group_by_line(classified_df, rows, [*spec.key_columns, "_batch"])


def _group_by_line(
    classified_df: DataFrame, rows: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Aggregate to one ``_row`` per line and reason. Lines without an ID are grouped by hash."""
    columns = rows.drop(TIME, LINE_ID).columns
    content_hash = F.when(F.col(LINE_ID).isNull(), row_hash(rows, columns))
    return (
        classified_df.groupBy(*group_columns, TIME, LINE_ID, content_hash, "_reason")
        .agg(
            F.first(F.struct(*columns)).alias("_row"),
            F.first("_decision").alias("_decision"),
            F.count("*").alias("_copies"),
        )
        .select(TIME, LINE_ID, "_reason", "_row", "_decision", "_copies")
    )


def _format_rejections(lines_df: DataFrame) -> DataFrame:
    reason = F.col("_reason")
    rejected_count = F.col("_copies") - (reason == "copy").cast("int")
    rejected_df = lines_df.filter(rejected_count > 0)
    return rejected_df.select("_row", reason, rejected_count).toDF(
        "line", "reason", "rejected_rows"
    )


def _find_duplicate_keys(rows: DataFrame, spec: LoadSpec) -> DataFrame:
    grouped = rows.groupBy(*spec.key_columns, spec.batch().alias("_batch"))
    counts_df = grouped.agg(
        F.count("*").alias("_rows"), F.max(spec.rank()).alias("_best")
    )
    return counts_df.filter(F.col("_rows") > 1).drop("_rows")
