"""Tests for loading feeds that have no business key."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.support import (
    OPEN_END_TIME,
    assert_same_rows,
    at,
    collect_sorted_rows,
    xxh64,
)
from tidemark import (
    AppendOnly,
    ContentHistory,
    LoadHistory,
    LoadSpec,
    SnapshotLog,
    catch_up,
    load_batch,
    load_in_full,
)
from tidemark.sources.readers import create_literal_df

SPEC = LoadSpec(time_column="meta_loaded", surrogate_key="id")
VALIDITY_COLUMNS = ("text", "meta_valid_from", "meta_valid_to", "meta_is_current")


@pytest.fixture
def source(spark):
    rows = [("a", "iron", at(2)), ("a", "iron", at(2)), ("b", None, at(2))]
    rows += [("a", "zinc", at(3)), ("c", None, at(3))]
    return create_literal_df(
        spark, rows, "text string, metal string, meta_loaded timestamp_ntz"
    )


def test_snapshot_log_loads_each_row_exactly_once_across_restarts(source, path):
    catch_up(source, path, SnapshotLog(SPEC), through=at(2))
    catch_up(source, path, SnapshotLog(SPEC))
    log_df = catch_up(source, path, SnapshotLog(SPEC)).read()
    expected_flags = [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("c", 1)]
    assert_same_rows(
        log_df.select("id", "meta_is_current"),
        [(xxh64([text.encode()]), flag) for text, flag in expected_flags],
    )


def test_empty_snapshot_leaves_no_current_rows(source, path):
    catch_up(source, path, SnapshotLog(SPEC))
    log_df = load_batch(source, path, SnapshotLog(SPEC), at(9)).read()
    assert collect_sorted_rows(log_df, "meta_is_current") == [(0,)] * 5


def test_longer_meta_prefix_includes_more_columns_in_content_hash(source):
    keys = collect_sorted_rows(
        SnapshotLog(SPEC, meta_prefix="meta_").shape(source), "id"
    )
    assert (xxh64([b"a", b"zinc"]),) in keys


def test_snapshot_log_requires_surrogate_key(source, path):
    with pytest.raises(ValueError, match="surrogate_key"):
        catch_up(source, path, SnapshotLog(replace(SPEC, surrogate_key=None)))


def test_append_only_load_does_not_rewrite_existing_files(source, path):
    load = AppendOnly(SPEC)
    first_batch_df = source.filter("day(meta_loaded) = 2")
    initial_df = load_in_full(first_batch_df, path, load, written_at=at(10)).read()
    with pytest.raises(ValueError, match="already loaded"):
        load_in_full(source, path, load)
    catch_up(source, path, load, written_at=at(11))
    final_df = catch_up(source, path, load, written_at=at(12)).read()
    assert (
        collect_sorted_rows(final_df, "meta_exec_date")
        == [(at(10),)] * 3 + [(at(11),)] * 2
    )
    assert set(initial_df.inputFiles()) < set(final_df.inputFiles())


def test_content_history_opens_version_for_each_batch_occurrence(source, path):
    load = ContentHistory(replace(SPEC, by_day=True))
    catch_up(source, path, load, through="2024-01-02")
    assert collect_sorted_rows(
        catch_up(source, path, load).read(), *VALIDITY_COLUMNS
    ) == [
        ("a", at(2, 0), at(3, 0), 0),
        ("a", at(3, 0), OPEN_END_TIME, 1),
        ("b", at(2, 0), OPEN_END_TIME, 1),
        ("c", at(3, 0), OPEN_END_TIME, 1),
    ]


def test_replayed_batch_supersedes_its_own_rows(source, path):
    load = LoadHistory(replace(SPEC, stamp=False))
    catch_up(source, path, load)
    target = load_batch(source, path, load, at(2))
    assert target.progress == str(at(3))
    assert collect_sorted_rows(
        target.read().filter("text = 'a'"), *VALIDITY_COLUMNS
    ) == [
        ("a", at(2, 0), at(1, 0), 0),
        ("a", at(2, 0), OPEN_END_TIME, 1),
        ("a", at(3, 0), OPEN_END_TIME, 1),
    ]


def test_replay_appends_when_row_identity_includes_write_time(source, path):
    load_batch(
        source, path, LoadHistory(SPEC), at(3), skip_earlier=True, written_at=at(10)
    )
    history_df = load_batch(
        source, path, LoadHistory(SPEC), at(3), written_at=at(11)
    ).read()
    assert collect_sorted_rows(history_df, "meta_is_current") == [(1,)] * 4
