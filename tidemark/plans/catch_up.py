"""Jobs that incrementally load source batches into a target table."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.errors.exceptions.captured import convert_exception
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import null_safe_comparison_key
from tidemark.functions.metadata import IS_LAST_MOVE, ROW_HASH, is_current, is_last_move
from tidemark.functions.times import (
    TIMESTAMP_NTZ,
    TimeLike,
    execution_date,
    time_literal,
    now,
)
from tidemark.operators import scd1
from tidemark.operators.batches import (
    BATCH,
    get_high_water_mark,
    collect_time_aggregate,
)
from tidemark.operators.checks import several_last_moves
from tidemark.operators.repair import find_revisions
from tidemark.operators.rows import union_all
from tidemark.operators.screening import (
    DuplicateKeyError,
    select_accepted_rows,
    deduplicate_by_key,
    assert_unique_keys,
    find_rejected_lines,
)
from tidemark.operators.skew import KeyHistogram, take_census
from tidemark.operators.spec import LINE_ID, TIME, LoadSpec, Names, normalize_names
from tidemark.plans.loads import (
    BUCKETS,
    LoadInput,
    LoadStrategy,
    Type2,
    key_bucket_expr,
    build_change_writes,
)
from tidemark.plans.run_log import RUNNING, RunLog, table_name
from tidemark.sources.scratch import temporary_steps
from tidemark.sources.target import Target, Write

logger = logging.getLogger(__name__)

BATCHES_PER_PASS = 1000


class EarlierBatchError(ValueError):
    """Raised when a batch is requested while an earlier batch is still pending."""


def catch_up(
    source: DataFrame,
    path: str,
    load: LoadStrategy,
    *,
    through: TimeLike | None = None,
    expected: DataFrame | None = None,
    written_at: TimeLike | None = None,
    strict: bool = False,
    batches_per_pass: int = BATCHES_PER_PASS,
    log: RunLog | None = None,
) -> Target:
    """Load the batches of ``source`` after the high-water mark of the table at ``path``.

    The table is created if it does not exist. Each pass applies multiple batches and atomically
    commits its rows, ``quarantine`` rows and high-water mark, so an interrupted run is safe to
    retry. A failed pass is bisected to isolate the failing batch: earlier batches are loaded, the
    failure is logged and the error is re-raised.

    Args:
        through: The last batch to load. Each day is loaded only once, so daily loads default to
            stopping at yesterday.
        expected: A calendar of batches to process even if they have no rows.
        written_at: The write time of new rows. Defaults to the current time.
        strict: Fail on a batch with duplicate keys. Always on for keyed loads without a line ID.
        batches_per_pass: Limits the rows a task sorts per key and the work lost on interruption.
    """
    if batches_per_pass < 1:
        raise ValueError("batches_per_pass must be at least 1")
    if load.spec.by_day:
        through = execution_date(through)
    target = Target(source.sparkSession, path)
    target.create(load.shape(source).schema, load.layout)
    log = log or RunLog.beside(target.spark, target.path)
    runner = _CatchUpRunner(source, target, load, written_at or now(), strict, log)

    while True:
        high_water_mark = target.progress
        histogram, batches = _profile_pending_batches(
            source, load, expected, high_water_mark, through, batches_per_pass
        )
        if batches:
            log.record(table_name(path), RUNNING, batches[:1])
            runner.load_until_failure(batches, histogram)
        if len(batches) < batches_per_pass:
            return target


def load_in_full(
    source: DataFrame, path: str, load: LoadStrategy, **options: Any
) -> Target:
    """Run the initial full load of a new table. Subsequent runs must use :func:`catch_up`.

    ``options`` are forwarded to :func:`catch_up`.
    """
    if Target(source.sparkSession, path).progress is not None:
        raise ValueError(
            f"{path} is already loaded; a full load would store its rows twice"
        )
    return catch_up(source, path, load, **options)


def adopt(
    table: DataFrame,
    path: str,
    load: LoadStrategy,
    loaded_through: TimeLike | None = None,
) -> Target:
    """Import an externally managed table so that :func:`catch_up` can continue loading it.

    ``loaded_through`` is the last batch loaded and defaults to the table's maximum batch time. It
    is required for a history with deletions: a delete-only snapshot leaves no row with its time.
    """
    target = Target(table.sparkSession, path)
    if target.progress is not None:
        raise ValueError(f"{path} is already loaded")
    if load.keyed:
        latest = table.filter(is_current()) if isinstance(load, Type2) else table
        assert_unique_keys(latest, load.spec.key_columns)
    (time_column,) = load.spec.projection.renamed(load.spec.time_column)
    if loaded_through is None:
        if load.detects_deletions:
            raise ValueError("a history with deletions requires loaded_through")
        loaded_through = get_high_water_mark(table, time_column)
    dtype = replace(load.spec, time_column=time_column).batch_type(table)
    target.commit(
        _parse_batch_time(target.spark, loaded_through, dtype),
        rows=Write(table, load.layout),
    )
    return target


def load_batch(
    source: DataFrame,
    path: str,
    load: LoadStrategy,
    batch: TimeLike,
    *,
    skip_earlier: bool = False,
    written_at: TimeLike | None = None,
    log: RunLog | None = None,
) -> Target:
    """Merge a single ``batch`` (a whole day for daily loads), even if it was already loaded.

    The high-water mark advances to this batch, so later catch-ups would skip any earlier batch.
    Raises :class:`EarlierBatchError` if one is pending, unless ``skip_earlier`` is set.
    """
    if not batch:
        raise ValueError("the batch to load is required")
    spark, spec = source.sparkSession, load.spec
    target = Target(spark, path)
    batches = [_parse_batch_time(spark, batch, spec.batch_type(source))]
    df = source.filter(
        spec.source_batch(source) == time_literal(batch, spec.batch_type(source))
    )
    log = log or RunLog.beside(spark, target.path)
    with log.stage(table_name(path), batches), temporary_steps(spark):
        if not skip_earlier and str(batches[0]) > (target.progress or ""):
            pending = _filter_pending(
                _all_batches(source, spec, None), target.progress, batch
            )
            if (first := collect_time_aggregate(pending, F.min(BATCH))) not in (
                None,
                batches[0],
            ):
                raise EarlierBatchError(f"the batch of {first} would never be loaded")
        target.create(load.shape(source).schema, load.layout)
        if load.keyed and spec.line_id is None:
            assert_unique_keys(spec.prepare(df), spec.key_columns)
        writes = load.merge(target, LoadInput(df, batches, written_at or now()))
        target.commit(batches[0], **writes)
    return target


def screen_batches(
    source: DataFrame, path: str, spec: LoadSpec, *, strict: bool = False
) -> Target:
    """Write the rows that a keyed load would accept, and route rejected rows to ``quarantine``."""
    prepared = spec.prepare(source)
    if strict:
        _require_unique_keys(prepared, spec)
    accepted = select_accepted_rows(prepared, spec).drop(TIME, LINE_ID)
    target = Target(source.sparkSession, path)
    with temporary_steps(target.spark):
        target.commit(
            rows=Write(accepted), quarantine=Write(find_rejected_lines(prepared, spec))
        )
    return target


def merge_latest(
    source: DataFrame,
    path: str,
    keys: Names,
    *,
    line_id: str | None = None,
    hash_column: str = ROW_HASH,
    written_at: TimeLike | None = None,
    time_type: str = TIMESTAMP_NTZ,
    buckets: int = BUCKETS,
    log: RunLog | None = None,
) -> Target:
    """Upsert the ``source`` rows flagged as latest into the table at ``path``, dropping the flag.

    If a key has multiple flagged lines, the highest ``line_id`` wins and the key is reported in the
    target's ``several_flagged`` table. Without a ``line_id``, duplicate keys raise an error.
    """
    keys = _require_keys(keys)
    target = Target(source.sparkSession, path)
    flagged = source.filter(is_last_move())
    partition_expr = key_bucket_expr(keys, buckets)
    log = log or RunLog.beside(target.spark, target.path)
    with log.stage(table_name(path)), temporary_steps(target.spark):
        if line_id is None:
            assert_unique_keys(flagged, keys)
        latest = (
            deduplicate_by_key(flagged, keys, F.col(line_id)) if line_id else flagged
        )
        changes = scd1.compute_upsert_changes(
            target.stored(),
            latest.drop(IS_LAST_MOVE),
            keys,
            F.col(hash_column),
            written_at=written_at,
            time_type=time_type,
        )
        distinct_lines = flagged.dropDuplicates([line_id]) if line_id else flagged
        conflicts = Write(several_last_moves(distinct_lines, keys))
        target.commit(
            **build_change_writes(target, changes, partition_expr),
            several_flagged=conflicts,
        )
    return target


def merge_values(
    rows: DataFrame,
    path: str,
    keys: Names,
    *,
    written_at: TimeLike | None = None,
    buckets: int = BUCKETS,
    log: RunLog | None = None,
) -> Target:
    """Upsert ``rows`` into the table at ``path``, updating a key if any of its values differs.

    Comparison is null-safe. Rows get created and updated timestamps. Duplicate keys raise an error.
    """
    keys = _require_keys(keys)
    target = Target(rows.sparkSession, path)
    log = log or RunLog.beside(target.spark, target.path)
    with log.stage(table_name(path)), temporary_steps(target.spark):
        assert_unique_keys(rows, keys)
        marker = null_safe_comparison_key(rows, rows.columns)
        changes = scd1.compute_upsert_changes(
            target.stored(), rows, keys, marker, written_at=written_at
        )
        target.commit(
            **build_change_writes(target, changes, key_bucket_expr(keys, buckets))
        )
    return target


def repair_history(
    source: DataFrame,
    late_rows: DataFrame,
    path: str,
    load: Type2,
    *,
    expected: DataFrame | None = None,
    written_at: TimeLike | None = None,
) -> DataFrame:
    """Merge late-arriving rows of ``source`` into the stored history and return the revisions.

    Batches after the high-water mark are left for the next catch-up. Nothing is written if there
    are no revisions. ``expected`` is the batch calendar the history was loaded with, if any.
    """
    target = Target(source.sparkSession, path)
    spec = load.spec
    high_water_mark = time_literal(target.progress, spec.batch_type(source))
    is_loaded = spec.source_batch(source) <= high_water_mark
    calendar = (
        _all_batches(source, spec, expected)
        .filter(F.col(BATCH) <= high_water_mark)
        .distinct()
    )
    with temporary_steps(target.spark):
        revisions = find_revisions(
            target.read(),
            source.filter(is_loaded),
            late_rows.filter(is_loaded),
            spec,
            load.versioning,
            written_at=written_at,
            calendar=calendar,
        )
    if not revisions.isEmpty():
        target.commit(rows=load.revise(target, revisions))
    return revisions


@dataclass(frozen=True)
class _CatchUpRunner:
    source: DataFrame
    target: Target
    load: LoadStrategy
    written_at: TimeLike
    strict: bool
    log: RunLog

    def load_until_failure(
        self, batches: Sequence[TimeLike], histogram: KeyHistogram | None
    ) -> None:
        table = table_name(self.target.path)
        start_time = time.monotonic()
        try:
            self._commit(batches, histogram)
        except Exception as error:
            if len(batches) == 1 or not _is_possible_data_error(error):
                self.log.failure(table, batches[0], start_time, error)
                raise
            logger.warning(
                "%s: %d batches failed together; splitting them", table, len(batches)
            )
        else:
            self.log.success(table, batches, start_time)
            return
        midpoint = len(batches) // 2
        self.load_until_failure(batches[:midpoint], histogram)
        self.load_until_failure(batches[midpoint:], histogram)

    def _commit(
        self, batches: Sequence[TimeLike], histogram: KeyHistogram | None
    ) -> None:
        spec = self.load.spec
        first, last = (
            time_literal(b, spec.batch_type(self.source))
            for b in (batches[0], batches[-1])
        )
        df = self.source.filter(spec.source_batch(self.source).between(first, last))
        if self.load.keyed and (self.strict or spec.line_id is None):
            _require_unique_keys(spec.prepare(df), spec)
        with temporary_steps(self.target.spark), _unwrap_spark_errors():
            load_input = LoadInput(df, batches, self.written_at, histogram)
            self.target.commit(
                batches[-1], **self.load.catch_up(self.target, load_input)
            )


def _require_keys(keys: Names) -> tuple[str, ...]:
    if not normalize_names(keys):
        raise ValueError("this load requires keys")
    return normalize_names(keys)


def _parse_batch_time(
    spark: SparkSession, value: TimeLike | None, dtype: str
) -> TimeLike | None:
    """Normalize a batch time to the canonical form used for the high-water mark."""
    return collect_time_aggregate(spark.range(0, 1, 1, 1), time_literal(value, dtype))


def _all_batches(
    source: DataFrame, spec: LoadSpec, expected: DataFrame | None
) -> DataFrame:
    source_batches = source.select(spec.source_batch(source).alias(BATCH))
    if expected is None:
        return source_batches
    return source_batches.union(
        expected.select(F.col(BATCH).cast(spec.batch_type(source)))
    )


def _filter_pending(
    rows: DataFrame, after: TimeLike | None, through: TimeLike | None
) -> DataFrame:
    batch = F.col(BATCH)
    dtype = rows.schema[BATCH].dataType
    pending = rows.filter(
        batch.isNotNull() if after is None else batch > time_literal(after, dtype)
    )
    return (
        pending
        if through is None
        else pending.filter(batch <= time_literal(through, dtype))
    )


def _profile_pending_batches(
    source: DataFrame,
    load: LoadStrategy,
    expected: DataFrame | None,
    after: TimeLike | None,
    through: TimeLike | None,
    limit: int,
) -> tuple[KeyHistogram | None, list[TimeLike]]:
    """Return a histogram of the pending keys and the next batches, using one column-pruned scan.

    Computed keys are counted later, during the load, where a failure can be traced to its batch.
    """
    spec = load.spec
    keys = spec.key_columns if load.keyed else []
    if (
        not keys
        or BATCH in keys
        or set(normalize_names(spec.keys)) & set(spec.projection.expressions)
    ):
        pending = _filter_pending(_all_batches(source, spec, expected), after, through)
        return (
            None,
            pending.distinct().orderBy(BATCH).limit(limit).toArrow()[BATCH].to_pylist(),
        )
    key_batches = spec.prepare(source).select(*keys, spec.batch().alias(BATCH))
    if expected is not None:
        key_batches = union_all(
            [key_batches, expected.select(F.col(BATCH).cast(spec.batch_type(source)))]
        )
    return take_census(_filter_pending(key_batches, after, through), keys, BATCH, limit)


def _require_unique_keys(prepared: DataFrame, spec: LoadSpec) -> None:
    assert_unique_keys(
        prepared.withColumn(TIME, spec.batch()), [*spec.key_columns, TIME]
    )


@contextmanager
def _unwrap_spark_errors() -> Iterator[None]:
    """Raise the underlying error when Spark reports a failed shared shuffle as multiple errors."""
    try:
        yield
    except Py4JJavaError as error:
        wrapper = error.java_exception
        if "STAGE_MATERIALIZATION_MULTIPLE_FAILURES" not in str(wrapper.getMessage()):
            raise
        raise convert_exception(
            wrapper.getCause() or wrapper.getSuppressed()[0]
        ) from error


def _is_possible_data_error(error: Exception) -> bool:
    """Return whether fewer batches could succeed. A bad column name or setting fails them all."""
    is_runtime_error = isinstance(
        error, (PySparkException, Py4JJavaError, DuplicateKeyError)
    )
    return is_runtime_error and not isinstance(error, AnalysisException)
