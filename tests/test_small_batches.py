"""Tests for load cost: source scans, and existing rows shuffled or rewritten."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.feeds import SPEC, feed, generate_key_scenarios, build_scenario_feed
from tests.support import at, collect_sorted_rows, settings
from tidemark import (
    ContentHistory,
    Deletes,
    Type1,
    Type2,
    Versioning,
    catch_up,
    merge_values,
)
from tidemark.operators import scd1, scd2
from tidemark.operators.skew import take_census
from tidemark.operators.spec import LoadSpec
from tidemark.sources.readers import create_literal_df
from tidemark.sources.scratch import materialize

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOADS = {
    "type1": Type1(SPEC),
    "type2": Type2(SPEC),
    "snapshots": Type2(SPEC, Versioning(grain="instant", deletes=Deletes())),
}


def make_snapshot_rows(day, changed=()):
    return [
        (100 * day + n, f"k{n}", "B" if n in changed else "A", at(day))
        for n in range(64)
    ]


def with_evaluation_counter(df, column):
    """Return an instrumented ``df`` and an accumulator that counts evaluations of ``column``."""
    counter = df.sparkSession.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: counter.add(1) or value, df.schema[column].dataType
    )
    return df.withColumn(column, counting_udf(column)), counter


def folders(df):
    return {file.rpartition("/")[0] for file in df.inputFiles()}


@pytest.mark.parametrize("kind", LOADS)
def test_catch_up_rewrites_only_changed_partition(spark, path, kind):
    source_df = materialize(
        feed(
            spark,
            make_snapshot_rows(1)
            + make_snapshot_rows(2)
            + make_snapshot_rows(3, changed=[5]),
        )
    )
    initial_dirs, unchanged_dirs, updated_dirs = (
        folders(catch_up(source_df, path, LOADS[kind], through=at(day)).read())
        for day in (1, 2, 3)
    )
    assert len(initial_dirs) == 8 and unchanged_dirs == initial_dirs
    assert len(initial_dirs - updated_dirs) == 1


def test_merge_rewrites_only_changed_partition(spark, path):
    def merge(changed_value, day):
        rows = [(key, changed_value if key == 5 else None) for key in range(64)]
        rows = create_literal_df(spark, rows, "key int, value int")
        return merge_values(rows, path, "key", written_at=at(day)).read()

    initial_df = merge(None, 1)
    unchanged_df = merge(None, 2)
    updated_df = merge(9, 3)
    assert folders(unchanged_df) == folders(initial_df)
    assert len(folders(initial_df) - folders(updated_df)) == 1
    assert collect_sorted_rows(updated_df.dropna(subset="meta_updated_at")) == [
        (5, 9, at(1), at(3))
    ]


def test_content_history_does_not_rewrite_rows_absent_from_new_batches(spark, path):
    load = ContentHistory(
        LoadSpec(time_column="meta_at", line_id="meta_line", surrogate_key="id")
    )
    rows = [
        (1, "gone", "A", at(1).replace(year=2023)),
        (2, "k", "A", at(1)),
        (3, "k", "A", at(2)),
    ]
    source_df = feed(spark, rows).withColumnsRenamed(
        {"line": "meta_line", "loaded": "meta_at"}
    )
    initial_dirs = folders(catch_up(source_df, path, load, through=at(1)).read())
    history_df = catch_up(source_df, path, load).read()
    assert [directory[-7:] for directory in initial_dirs & folders(history_df)] == [
        "2023-01"
    ]
    assert collect_sorted_rows(history_df, "meta_line", "meta_is_current") == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_change_batch_sorts_only_existing_rows_with_matching_keys(spark):
    history_df = materialize(
        scd2.build_history(feed(spark, make_snapshot_rows(1)), SPEC, Versioning())
    )
    existing_df, sorted_row_counter = with_evaluation_counter(
        history_df, "meta_row_hash"
    )
    batch_df = feed(spark, [(999, "k5", "B", at(2))])
    with settings(spark, NO_BROADCAST_CONF):
        key_stats, _ = take_census(batch_df, ["code"])
        changes = scd2.pending_changes(
            existing_df, batch_df, SPEC, Versioning(), census=key_stats
        )
    assert collect_sorted_rows(changes.revised_keys, "code") == [("k5",)]
    assert sorted_row_counter.value == 1


@pytest.mark.parametrize("kind", LOADS)
@pytest.mark.parametrize("is_loaded", [False, True])
def test_catch_up_scans_source_three_times_and_reads_all_columns_once(
    spark, path, kind, is_loaded
):
    if is_loaded:
        initial_df = feed(spark, [(0, "k1", "Z", at(1, hour=1))]).withColumn(
            "notes", F.lit("n")
        )
        catch_up(initial_df, path, LOADS[kind])
    rows = (
        make_snapshot_rows(1)
        + make_snapshot_rows(2, changed=range(64)) * 2
        + [(1, "k1", "C", at(1))]
    )
    base_df = materialize(
        feed(spark, rows).withColumns({"notes": F.lit("n"), "seen": F.lit(True)})
    )
    source_df, full_row_counter = with_evaluation_counter(base_df, "notes")
    source_df, scanned_row_counter = with_evaluation_counter(source_df, "seen")
    with settings(spark, NO_BROADCAST_CONF):
        target = catch_up(source_df.filter("seen").drop("seen"), path, LOADS[kind])
    assert (scanned_row_counter.value, full_row_counter.value) == (
        3 * len(rows),
        len(rows),
    )
    assert collect_sorted_rows(
        target.read("quarantine").agg(F.sum("rejected_rows"))
    ) == [(len(rows) - 128,)]


def test_cached_source_is_sorted_once(spark):
    rows = make_snapshot_rows(1) + make_snapshot_rows(2, changed=[5]) * 2
    cached_df = materialize(feed(spark, rows)).persist()
    source_df, hash_counter = with_evaluation_counter(cached_df, "meta_row_hash")
    with settings(spark, NO_BROADCAST_CONF):
        scd2.pending_changes(None, source_df, SPEC, LOADS["snapshots"].versioning)
    cached_df.unpersist()
    assert hash_counter.value == 2 * len(rows)


def test_duplicates_of_unchanged_rows_are_rejected_without_overwriting(spark):
    source_df = materialize(
        build_scenario_feed(spark, generate_key_scenarios("AB-", 4))
    )
    baseline_changes = scd1.compute_pending_changes(None, source_df, SPEC, at(9))
    changes_with_duplicates = scd1.compute_pending_changes(
        None, source_df.union(source_df), SPEC, at(9)
    )
    assert collect_sorted_rows(changes_with_duplicates.added) == collect_sorted_rows(
        baseline_changes.added
    )
    assert collect_sorted_rows(
        changes_with_duplicates.rejected, "line.*"
    ) == collect_sorted_rows(source_df)


def test_load_cleans_up_intermediate_tables(spark, path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_dirs = set(checkpoint_dir.glob("step-*"))
    catch_up(feed(spark, make_snapshot_rows(1)), path, Type2(SPEC))
    assert set(checkpoint_dir.glob("step-*")) == initial_dirs


def test_hot_key_rows_are_all_loaded_or_quarantined(spark, path):
    source_df = spark.range(0, 12_000, 1, 4).selectExpr(
        "id DIV 2 AS line",
        "if(id < 11900, 'hot', string(id DIV 2)) AS code",
        "string(id DIV 2) AS meta_row_hash",
        "timestamp_ntz'2024-01-01 06:00:00' AS loaded",
    )
    with settings(spark, NO_BROADCAST_CONF):
        target = catch_up(source_df, path, Type2(SPEC))
    assert collect_sorted_rows(target.read().agg(F.count("*"), F.min("line"))) == [
        (51, 5949)
    ]
    assert collect_sorted_rows(
        target.read("quarantine").agg(F.sum("rejected_rows"))
    ) == [(12_000 - 51,)]
