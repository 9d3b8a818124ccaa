"""Tests for SCD Type 1 tables and latest-row upserts."""

from __future__ import annotations

from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.feeds import SPEC, feed, generate_key_scenarios, build_scenario_feed
from tests.support import assert_same_rows, at, collect_sorted_rows
from tidemark import Type1, catch_up, merge_latest
from tidemark.operators import scd1
from tidemark.operators.screening import DuplicateKeyError
from tidemark.sources.readers import create_literal_df

MOVES_SCHEMA = "line int, code string, meta_row_hash string, META_IS_LAST_MOVE string"


def expected_latest_changes(scenarios):
    for scenario in scenarios:
        hashed_rows = [
            (symbol, at(day))
            for day, symbol in enumerate(scenario, 1)
            if symbol in "AB"
        ]
        changes = [
            next(group) for _, group in groupby(hashed_rows, key=lambda row: row[0])
        ]
        if changes:
            yield scenario, *changes[-1]


@pytest.mark.parametrize("stopped_after", [1, 2, 4])
def test_catch_up_keeps_latest_change_per_key(spark, stopped_after):
    scenarios = generate_key_scenarios("AB?-", 4)
    source_df = build_scenario_feed(spark, scenarios)
    in_first_load = F.col("loaded") <= str(at(stopped_after))
    existing_df = scd1.catch_up(None, source_df.filter(in_first_load), SPEC)
    result_df = scd1.catch_up(existing_df, source_df.filter(~in_first_load), SPEC)
    assert_same_rows(
        result_df.select("code", "meta_row_hash", "loaded"),
        expected_latest_changes(scenarios),
    )


def test_merge_sets_exec_date_only_on_written_rows(spark):
    spec = replace(SPEC, hash_column="token")
    source_df = build_scenario_feed(
        spark, ["AA", "AB", "A?", "?A", "A-", "-?"]
    ).unionByName(
        feed(
            spark,
            [(98, None, "A", at(1)), (99, None, "A", at(2)), (99, None, "A", at(2))],
        )
    )
    target_df = None
    for day in (1, 2):
        batch_df = source_df.filter(F.day("loaded") == day).withColumnRenamed(
            "meta_row_hash", "token"
        )
        target_df = scd1.merge_batch(target_df, batch_df, spec, written_at=at(day, 23))
    assert_same_rows(
        target_df.select("code", "token", F.day("meta_exec_date")),
        [
            ("AA", "A", 1),
            ("AB", "B", 2),
            ("A?", "A", 1),
            ("?A", None, 1),
            ("A-", "A", 1),
            ("-?", None, 2),
            (None, "A", 1),
            (None, "A", 2),
        ],
    )


def test_surrogate_key_is_rejected_for_single_column_key(spark):
    with pytest.raises(ValueError, match="single-column"):
        scd1.merge_batch(None, feed(spark, []), replace(SPEC, surrogate_key="id"))


def test_only_changed_partitions_are_rewritten(spark, path):
    load = Type1(SPEC, partition_by="left(code, 1)")
    rows = [(1, "a1", "A", at(1)), (2, "b1", "A", at(1)), (3, "b2", "A", at(1))]
    original_files = (
        catch_up(feed(spark, rows), path, load).read(partitions=["a"]).inputFiles()
    )
    target = catch_up(feed(spark, [*rows, (4, "b1", "B", at(2))]), path, load)
    assert (
        original_files and target.read(partitions=["a"]).inputFiles() == original_files
    )
    assert collect_sorted_rows(target.read(), "line") == [(1,), (3,), (4,)]


def test_partition_expression_must_use_only_key_columns(spark, path):
    with pytest.raises(ValueError, match="may use only"):
        catch_up(
            build_scenario_feed(spark, ["AB"]),
            path,
            Type1(SPEC, partition_by="day(loaded)"),
        )


def test_latest_rows_are_upserted_with_audit_timestamps(spark, path):
    first_batch = [
        (1, "same", "A", "Y"),
        (2, "moved", "A", "Y"),
        (3, "unflagged", "A", "y"),
    ]
    second_batch = [
        (4, "same", "A", "Y"),
        (5, "moved", "B", "Y"),
        (6, "moved", "C", "Y"),
    ]
    second_batch += [(7, "new", None, "Y")] * 2
    for day, rows in enumerate([first_batch, second_batch], 1):
        moves_df = create_literal_df(spark, rows, MOVES_SCHEMA)
        target = merge_latest(
            moves_df, path, "code", line_id="line", written_at=at(day)
        )
    assert collect_sorted_rows(target.read()) == [
        (1, "same", "A", at(1), None),
        (6, "moved", "C", at(1), at(2)),
        (7, "new", None, at(2), None),
    ]
    assert collect_sorted_rows(target.read("several_flagged")) == [("moved", 2)]


def test_upsert_rejects_empty_key_list_and_duplicates_without_tiebreaker(spark, path):
    moves_df = create_literal_df(
        spark, [(1, "k", "A", "Y"), (2, "k", "B", "Y")], MOVES_SCHEMA
    )
    with pytest.raises(ValueError, match="requires keys"):
        merge_latest(moves_df, path, [])
    with pytest.raises(DuplicateKeyError):
        merge_latest(moves_df, path, "code")
