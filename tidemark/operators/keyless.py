"""Loads for feeds with no natural key: append-only tables, snapshot logs and content histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import content_key
from tidemark.functions.metadata import (
    CREATED_AT,
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    WRITTEN_AT,
    is_current,
    with_metadata,
)
from tidemark.functions.times import (
    OPEN_END,
    TimeLike,
    time_literal,
    now,
    format_timestamp_seconds,
)
from tidemark.operators.rows import union_all
from tidemark.operators.skew import broadcast_if_small, deduplicate_skewed_keys
from tidemark.operators.spec import LINE_ID, TIME, LoadSpec, Versioning
from tidemark.sources.target import require_same_columns

# Source columns with this prefix are excluded from a row's content key.
META_PREFIX = "meta"


def build_append_only_rows(
    source: DataFrame, spec: LoadSpec, written_at: TimeLike | None = None
) -> DataFrame:
    """Add the load metadata for an append-only table to every source row.

    The surrogate key is derived from all columns, including the write time and the current flag.
    """
    prepared = _prepare_with_metadata(
        source, spec, written_at, {IS_CURRENT: F.lit(1)}
    ).drop(TIME, LINE_ID)
    if spec.surrogate_key is None:
        return prepared
    return _with_surrogate_key(prepared, spec, content_key(prepared, prepared.columns))


def append_snapshots(
    target: DataFrame | None,
    source: DataFrame,
    spec: LoadSpec,
    *,
    latest: TimeLike | None = None,
    written_at: TimeLike | None = None,
    meta_prefix: str = META_PREFIX,
) -> DataFrame:
    """Append full snapshots to a log, marking only the ``latest`` snapshot's rows as current.

    Unchanged rows are appended too, so no join or shuffle is needed. Identical content gets the
    same surrogate key in every snapshot. ``latest`` defaults to the source's last batch.
    """
    written_at = written_at or now()
    if latest is None:
        latest_batch = source.agg(F.max(spec.source_batch(source))).scalar()
    else:
        latest_batch = time_literal(latest, spec.batch_type(source))
    metadata = {
        IS_CURRENT: (spec.batch() == latest_batch).cast("int"),
        CREATED_AT: time_literal(written_at, spec.time_type(source)),
    }
    prepared = _prepare_with_metadata(source, spec, written_at, metadata)
    new_rows = _with_surrogate_key(
        prepared, spec, _content(source, prepared, spec, meta_prefix)
    ).drop(TIME, LINE_ID)
    if target is None:
        return new_rows
    require_same_columns(target.schema, new_rows.schema)
    return new_rows.unionByName(target.withColumn(IS_CURRENT, F.lit(0)))


def key_by_content(
    source: DataFrame,
    spec: LoadSpec,
    versioning: Versioning,
    written_at: TimeLike | None = None,
    meta_prefix: str = META_PREFIX,
) -> DataFrame:
    """Prepare input for :func:`append_versions`, deriving the surrogate key from row content.

    Every batch containing that content starts a new version. An edited row gets a new key, so its
    previous version stays open.
    """
    versions = _prepare_open_versions(source, spec, versioning, written_at)
    return _with_surrogate_key(
        versions, spec, _content(source, versions, spec, meta_prefix)
    )


def key_by_load(
    source: DataFrame,
    spec: LoadSpec,
    versioning: Versioning,
    written_at: TimeLike | None = None,
) -> DataFrame:
    """Prepare input for :func:`append_versions`, keyed on the whole row including load metadata.

    New batches are appended, and a replayed batch supersedes its own earlier rows. With
    ``spec.stamp``, the write time is also part of the key, so replays are appended as well.
    """
    versions = _prepare_open_versions(source, spec, versioning, written_at)
    content_columns = versions.drop(
        TIME, LINE_ID, VALID_FROM, VALID_TO, IS_CURRENT
    ).columns
    bounds = [
        format_timestamp_seconds(F.col(bound)) for bound in (VALID_FROM, VALID_TO)
    ]
    return _with_surrogate_key(
        versions,
        spec,
        content_key(versions, content_columns, *bounds, F.col(IS_CURRENT)),
    )


def append_versions(
    target: DataFrame | None,
    incoming: DataFrame,
    spec: LoadSpec,
    versioning: Versioning,
) -> DataFrame:
    """Append one version per surrogate key and batch to a history, closing the previous version.

    Target keys absent from ``incoming`` bypass the window. They also avoid any shuffle if the
    incoming keys are small enough to broadcast.
    """
    key, unaffected_dfs = spec.surrogate_key, []
    events = deduplicate_skewed_keys(incoming, [key], spec.batch(), [LINE_ID])
    if target is not None:
        require_same_columns(target.schema, events.drop(TIME, LINE_ID).schema)
        incoming_keys = broadcast_if_small(incoming.select(key).distinct())
        is_current_row = is_current()
        events = union_all(
            [
                events,
                target.filter(is_current_row).join(incoming_keys, key, "left_semi"),
            ]
        )
        unaffected_dfs = [
            target.filter(is_current_row).join(incoming_keys, key, "left_anti"),
            target.filter(~is_current_row),
        ]
    key_window = Window.partitionBy(key).orderBy("_batch", LINE_ID)
    is_duplicate = F.lead("_batch").over(key_window) == F.col("_batch")
    flagged = events.withColumn("_batch", spec.batch()).withColumn(
        "_outranked", is_duplicate
    )
    deduplicated = flagged.filter(~F.col("_outranked").eqNullSafe(True))

    next_valid_from = F.lead(VALID_FROM).over(key_window)
    validity_columns = {
        VALID_TO: F.coalesce(versioning.end(next_valid_from), VALID_TO),
        IS_CURRENT: next_valid_from.isNull().cast("int"),
    }
    versions = deduplicated.withColumns(validity_columns).drop(
        TIME, LINE_ID, "_batch", "_outranked"
    )
    return union_all([versions, *unaffected_dfs])


def _prepare_with_metadata(
    source: DataFrame,
    spec: LoadSpec,
    written_at: TimeLike | None,
    metadata: dict[str, Column],
) -> DataFrame:
    audit_columns = (
        {WRITTEN_AT: time_literal(written_at or now(), spec.time_type(source))}
        if spec.stamp
        else {}
    )
    return with_metadata(spec.prepare(source), audit_columns | metadata)


def _prepare_open_versions(
    source: DataFrame,
    spec: LoadSpec,
    versioning: Versioning,
    written_at: TimeLike | None,
) -> DataFrame:
    if versioning.deletes is not None:
        raise ValueError("a history without keys cannot detect deletions")
    dtype = spec.time_type(source)
    validity_columns = {
        VALID_FROM: versioning.start(F.col(TIME), dtype),
        VALID_TO: time_literal(OPEN_END, dtype),
        IS_CURRENT: F.lit(1),
    }
    return _prepare_with_metadata(source, spec, written_at, validity_columns)


def _content(
    source: DataFrame, prepared: DataFrame, spec: LoadSpec, meta_prefix: str
) -> Column:
    content_columns = [
        name
        for name in spec.projection.carried(source)
        if not name.startswith(meta_prefix)
    ]
    return content_key(prepared, spec.projection.renamed(content_columns))


def _with_surrogate_key(df: DataFrame, spec: LoadSpec, key_expr: Column) -> DataFrame:
    spec.require("surrogate_key")
    return df.select(key_expr.alias(spec.surrogate_key), "*")
