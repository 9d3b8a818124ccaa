"""Tests for surrogate keys, change-detection hashes and time helpers."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.support import at, collect_sorted_rows, settings, xxh64
from tidemark.functions import times
from tidemark.functions.keys import business_key, row_hash, version_key
from tidemark.sources.readers import create_literal_df


def test_business_key_normalizes_case_outer_spaces_and_nulls(spark):
    rows = [
        (" a", 1, "A,1"),
        ("a ", 1, "A ,1"),
        (None, 1, "1"),
        (None, None, ""),
        ("é", None, "É"),
    ]
    df = create_literal_df(spark, rows, "code string, part int, text string")
    for text, key in collect_sorted_rows(
        df.select("text", business_key(["code", "part"]))
    ):
        assert key == xxh64([text.encode()])
    assert xxh64([b"A,1"]) == -1226311247726162153


def test_version_key_ignores_fractional_seconds(spark):
    key = version_key(["id"], times.time_literal("2024-01-01 00:00:00.999"))
    assert collect_sorted_rows(spark.range(7, 8).select(key)) == [
        (4939239910455348432,)
    ]


def test_row_hash_changes_when_any_value_changes(spark):
    rows = [
        ("a", None, at(1)),
        (None, "a", at(1)),
        ("a", "", at(1)),
        ("A", None, at(1)),
        ("a ", None, at(1)),
        ("a", "null", at(1)),
        ('a","1":"', None, at(1)),
        ("a", None, at(1) + timedelta(microseconds=1)),
        (None, None, None),
    ]
    df = create_literal_df(
        spark, rows * 2, "one string, two string, time timestamp_ntz"
    )
    hashes = {
        value for (value,) in collect_sorted_rows(df.select(row_hash(df, df.columns)))
    }
    assert len(hashes) == len(rows)
    assert {len(value) for value in hashes} == {64}


def test_row_hash_ignores_session_time_zone_and_map_order(spark):
    def compute_hash(entries):
        df = spark.sql(
            f"SELECT timestamp '2024-01-01 00:00:00Z' t, array(map({entries})) m"
        )
        return collect_sorted_rows(df.select(row_hash(df, df.columns)))

    baseline_hash = compute_hash("1, 2, 3, 4")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert compute_hash("3, 4, 1, 2") == baseline_hash


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_ts = times.time_literal("2024-03-10 02:30:00.05")
    elapsed_seconds = times.seconds_between(times.day_before(dst_gap_ts), dst_gap_ts)
    columns = times.format_timestamp_millis(dst_gap_ts), elapsed_seconds
    assert collect_sorted_rows(spark.range(1).select(*columns)) == [
        ("2024-03-10 02:30:00.050", 86400)
    ]


@pytest.mark.parametrize("empty", [None, "", "  "])
def test_empty_execution_date_defaults_to_yesterday(monkeypatch, empty):
    monkeypatch.setattr(times, "now", lambda: datetime(2024, 3, 1, 9))
    assert (
        times.execution_date(empty)
        == times.execution_date(" 2024-02-29")
        == date(2024, 2, 29)
    )
