"""Tests for SCD Type 2: hand-computed cases, and all short per-key scenarios against a reference replay."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.feeds import (
    HISTORY_COLUMNS,
    MILLISECOND,
    SPEC,
    feed,
    replay,
    generate_key_scenarios,
    build_scenario_feed,
)
from tests.support import OPEN_END_TIME, assert_same_rows, at, collect_sorted_rows
from tidemark import Deletes, LoadSpec, Projection, Versioning
from tidemark.operators import scd2
from tidemark.operators.batches import build_batch_calendar, fill_daily_batches
from tidemark.operators.rows import union_all
from tidemark.sources.scratch import materialize

BATCH_TIMES = [at(1), at(2), at(2, 18), at(3), at(5), at(6)]
WRITE_DELAY = timedelta(hours=24)
VERSIONING_MODES = {
    "day": Versioning(),
    "instant": Versioning(grain="instant"),
    "half_open": Versioning(bounds="half_open"),
    "reopen": Versioning(grain="instant", deletes=Deletes()),
    "ignore_day_before": Versioning(
        deletes=Deletes(on_return="ignore", dated="day_before")
    ),
    "guarded": Versioning(
        grain="instant", deletes=Deletes(on_return="ignore", guard="write_time")
    ),
}


def delayed(time):
    """Return the write time, ``time`` plus ``WRITE_DELAY``, for a Column or a Python datetime."""
    return time + (WRITE_DELAY if isinstance(time, datetime) else F.lit(WRITE_DELAY))


def assert_equals_replay(history_df, scenarios, versioning):
    expected = [
        version
        for scenario in scenarios
        for version in replay(scenario, BATCH_TIMES, versioning, delayed)
    ]
    assert_same_rows(history_df.select(*HISTORY_COLUMNS, "meta_exec_date"), expected)


@pytest.mark.parametrize(
    ("mode", "story", "versions"),
    [
        ("day", "AAA", [("A", at(1, 0), OPEN_END_TIME, 1)]),
        ("day", "A-A", [("A", at(1, 0), OPEN_END_TIME, 1)]),
        (
            "day",
            "AAB",
            [("A", at(1, 0), at(2, 0), 0), ("B", at(3, 0), OPEN_END_TIME, 1)],
        ),
        (
            "half_open",
            "AAB",
            [("A", at(1, 0), at(3, 0), 0), ("B", at(3, 0), OPEN_END_TIME, 1)],
        ),
        (
            "instant",
            "AB-",
            [("A", at(1), at(2) - MILLISECOND, 0), ("B", at(2), OPEN_END_TIME, 1)],
        ),
        (
            "reopen",
            "A-A",
            [("A", at(1), at(2) - MILLISECOND, 0), ("A", at(3), OPEN_END_TIME, 1)],
        ),
        ("reopen", "A?-", [("A", at(1), at(3) - MILLISECOND, 1)]),
        ("ignore_day_before", "A-B", [("A", at(1, 0), at(1), 1)]),
        ("guarded", "A--", [("A", at(1), OPEN_END_TIME, 1)]),
    ],
)
def test_build_history_matches_expected_versions(spark, mode, story, versions):
    source_df = build_scenario_feed(spark, {story, "CCC"})
    history_df = scd2.build_history(
        source_df, SPEC, VERSIONING_MODES[mode], written_at="2024-02-01"
    )
    assert_same_rows(
        history_df.filter(F.col("code") == story).select(*HISTORY_COLUMNS[1:]), versions
    )


@pytest.mark.parametrize("mode", VERSIONING_MODES)
def test_single_pass_build_matches_replay(spark, mode):
    scenarios = generate_key_scenarios("AB?-", len(BATCH_TIMES))
    source_df = materialize(build_scenario_feed(spark, scenarios, BATCH_TIMES))
    history_df = scd2.build_history(
        source_df, SPEC, VERSIONING_MODES[mode], written_at=delayed
    )
    assert_equals_replay(history_df, scenarios, VERSIONING_MODES[mode])


@pytest.mark.parametrize("mode", ["day", "reopen", "ignore_day_before", "guarded"])
def test_incremental_catch_up_matches_replay(spark, mode):
    scenarios = generate_key_scenarios("AB?-", len(BATCH_TIMES))
    source_df = materialize(build_scenario_feed(spark, scenarios, BATCH_TIMES))
    history_df = None
    for batch_times in (BATCH_TIMES[:2], BATCH_TIMES[2:3], BATCH_TIMES[3:]):
        batches_df = source_df.filter(
            F.col("loaded").between(str(batch_times[0]), str(batch_times[-1]))
        )
        history_df = materialize(
            scd2.catch_up(
                history_df, batches_df, SPEC, VERSIONING_MODES[mode], written_at=delayed
            )
        )
    assert_equals_replay(history_df, scenarios, VERSIONING_MODES[mode])


@pytest.mark.parametrize("mode", ["day", "reopen", "ignore_day_before", "guarded"])
def test_conflicts_duplicates_and_null_keys_are_rejected_without_changing_history(
    spark, mode
):
    scenarios = generate_key_scenarios("AB-", len(BATCH_TIMES))
    valid_df = build_scenario_feed(spark, scenarios, BATCH_TIMES)
    conflicting_df = valid_df.withColumns(
        {"line": -1 - F.col("line"), "meta_row_hash": F.lit("Z")}
    )
    invalid_by_reason = {
        "copy": valid_df.filter("line % 3 = 0"),
        "outranked": conflicting_df.filter("line % 2 = 0"),
        "null_key": conflicting_df.filter("line % 10 = -1").withColumn(
            "code", F.lit(None).cast("string")
        ),
    }
    source_df = materialize(union_all([valid_df, *invalid_by_reason.values()]))
    history_df = None
    rejected_dfs = []
    for batch_times in (BATCH_TIMES[:2], BATCH_TIMES[2:]):
        batches_df = source_df.filter(
            F.col("loaded").between(str(batch_times[0]), str(batch_times[-1]))
        )
        changes = scd2.pending_changes(
            history_df, batches_df, SPEC, VERSIONING_MODES[mode], written_at=delayed
        )
        history_df = materialize(changes.applied_to(history_df))
        rejected_dfs.append(
            changes.rejected.select("line.line", "reason", "rejected_rows")
        )
    assert_equals_replay(history_df, scenarios, VERSIONING_MODES[mode])
    expected = [
        (line, reason, 1)
        for reason, df in invalid_by_reason.items()
        for (line,) in collect_sorted_rows(df, "line")
    ]
    assert_same_rows(union_all(rejected_dfs), expected)


@pytest.mark.parametrize("mode", VERSIONING_MODES)
def test_batch_by_batch_merge_matches_replay(spark, mode):
    scenarios = generate_key_scenarios("AB-", 5)
    source_df = build_scenario_feed(spark, scenarios, BATCH_TIMES)
    history_df = None
    for time in BATCH_TIMES[:5]:
        batch_df = source_df.filter(F.col("loaded") == str(time))
        history_df = materialize(
            scd2.merge_batch(
                history_df,
                batch_df,
                SPEC,
                VERSIONING_MODES[mode],
                batch_time=time,
                written_at=delayed,
            )
        )
    assert_equals_replay(history_df, scenarios, VERSIONING_MODES[mode])


def test_merge_inserts_null_keys_and_ignores_null_hashes(spark):
    first_batch = [
        (1, None, "A", at(1)),
        (2, "frozen", None, at(1)),
        (3, "kept", "A", at(1)),
    ]
    second_batch = [(4, None, "A", at(2))] * 2 + [
        (5, "frozen", "B", at(2)),
        (6, "kept", None, at(2)),
    ]
    existing_df = scd2.merge_batch(
        None, feed(spark, first_batch), SPEC, VERSIONING_MODES["reopen"]
    )
    merged_df = scd2.merge_batch(
        existing_df,
        feed(spark, second_batch),
        SPEC,
        VERSIONING_MODES["reopen"],
        batch_time=at(2),
    )
    assert collect_sorted_rows(merged_df, "line", "meta_valid_to") == [
        (line, OPEN_END_TIME) for line in (1, 2, 3, 4)
    ]


def test_catch_up_preserves_existing_null_key_rows(spark):
    existing_df = scd2.build_open_versions(
        feed(spark, [(1, None, "A", at(1))] * 2), SPEC, VERSIONING_MODES["reopen"]
    )
    history_df = scd2.catch_up(
        existing_df,
        feed(spark, [(2, "k", "A", at(2))]),
        SPEC,
        VERSIONING_MODES["reopen"],
    )
    assert collect_sorted_rows(history_df, "line", "meta_valid_to") == [
        (1, OPEN_END_TIME),
        (1, OPEN_END_TIME),
        (2, OPEN_END_TIME),
    ]


@pytest.mark.parametrize("load", [scd2.merge_batch, scd2.catch_up])
def test_batch_with_unexpected_columns_is_rejected(spark, load):
    source_df = build_scenario_feed(spark, ["A"])
    existing_df = scd2.build_open_versions(source_df, SPEC, Versioning())
    with pytest.raises(ValueError, match="unexpected.*colour"):
        load(
            existing_df,
            source_df.withColumn("colour", F.lit("red")),
            SPEC,
            Versioning(),
        )


def test_day_without_rows_is_treated_as_empty_snapshot(spark):
    source_df = build_scenario_feed(spark, ["AA"], [at(1), at(4)])
    calendar_df = fill_daily_batches(
        build_batch_calendar(source_df, "loaded"), timedelta(hours=5)
    )
    assert collect_sorted_rows(calendar_df) == [
        (at(1),),
        (at(2, 5),),
        (at(3, 5),),
        (at(4),),
    ]
    history_df = scd2.build_history(
        source_df, SPEC, VERSIONING_MODES["reopen"], calendar=calendar_df
    )
    assert collect_sorted_rows(history_df, *HISTORY_COLUMNS[2:]) == [
        (at(1), at(2, 5) - MILLISECOND, 0),
        (at(4), OPEN_END_TIME, 1),
    ]


def test_by_day_uses_only_latest_row_per_day(spark):
    source_df = feed(
        spark, [(1, "k", "A", at(1)), (9, "k", "B", at(2)), (2, "k", "A", at(2, 18))]
    )
    history_df = scd2.build_history(
        source_df, replace(SPEC, by_day=True), VERSIONING_MODES["half_open"]
    )
    assert collect_sorted_rows(history_df, "line") == [(1,)]


def test_projection_can_rename_key_and_drop_time_and_line_columns(spark):
    projection = Projection(
        exclude=["line", "loaded", "CODE", "unknown"],
        rename={"code": "asset", "meta_row_hash": "marker"},
        expressions={"code": "upper(code)"},
    )
    spec = replace(SPEC, projection=projection, surrogate_key="id", stamp=False)
    source_df = feed(spark, [(1, "k", "A", at(1)), (2, "K", "B", at(3))])
    history_df = scd2.catch_up(None, source_df, spec, Versioning())
    assert history_df.columns == ["id", "asset", "marker", *HISTORY_COLUMNS[2:]]
    assert collect_sorted_rows(history_df, "asset", "marker", "meta_valid_to") == [
        ("K", "A", at(2, 0)),
        ("K", "B", OPEN_END_TIME),
    ]


def test_nested_values_are_compared_by_content(spark):
    source_df = spark.sql("""
        SELECT 'k' AS code, date_add(DATE '2024-01-01', line) AS loaded, * FROM VALUES
            (1, CAST(NULL AS array<string>), map('a', 1, 'b', 2)),
            (2, array(), map('a', 1, 'b', 2)),
            (3, array(), map('b', 2, 'a', 1)),
            (4, array(NULL), map('b', 2, 'a', 1)),
            (5, array(NULL), map('b', 2, 'a', 1)),
            (6, array(NULL), map('b', 3, 'a', 1)) AS t(line, items, tags)
        """)
    history_df = scd2.catch_up(
        None, source_df, replace(SPEC, tracked=["items", "tags"]), Versioning()
    )
    assert collect_sorted_rows(history_df, "line") == [(1,), (2,), (4,), (6,)]


def test_hot_key_produces_correct_history(spark):
    source_df = spark.range(30_000).selectExpr(
        "id AS line",
        "if(id < 29990, 'hot', 'cold') AS code",
        "string(id % 2) AS meta_row_hash",
        "timestamp_ntz '2024-01-01 06:00:00' + make_dt_interval(id % 2) AS loaded",
    )
    history_df = scd2.catch_up(None, source_df, SPEC, VERSIONING_MODES["reopen"])
    assert collect_sorted_rows(history_df, "line", "meta_is_current") == [
        (29988, 0),
        (29989, 1),
        (29998, 0),
        (29999, 1),
    ]


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Deletes(dated="next_week"),
        lambda: Deletes(on_return="revive"),
        lambda: Versioning(grain="hour"),
        lambda: Versioning(bounds="open"),
        lambda: LoadSpec(time_column=""),
    ],
)
def test_invalid_options_are_rejected(declare):
    with pytest.raises(ValueError):
        declare()
