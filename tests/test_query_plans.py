"""Tests for operator query plans: shuffles, predicate pushdown, broadcasts and skew handling."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.feeds import SPEC, build_scenario_feed
from tests.support import collect_sorted_rows, settings
from tidemark import Deletes, Versioning
from tidemark.fleet.gold.daily_fact import build_daily_fact
from tidemark.fleet.gold.spend import build_spend_to_date
from tidemark.fleet.silver.vehicles import vehicle_history_by_day
from tidemark.fleet.tables import read_table
from tidemark.functions.metadata import is_current
from tidemark.operators.batches import find_pending_batches
from tidemark.operators.outliers import find_group_outliers
from tidemark.operators.rows import latest_per_key
from tidemark.operators.scd2 import build_history
from tidemark.operators.skew import (
    broadcast_if_small,
    salted_join,
    null_safe_skew_join,
    deduplicate_skewed_keys,
)
from tidemark.operators.temporal import as_of_join
from tidemark.sources.scratch import materialize

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) key", "id % 2 step"
    )


@pytest.mark.parametrize("deletes", [None, Deletes(), Deletes(on_return="ignore")])
def test_build_history_uses_one_shuffle_and_one_sort(spark, plan, deletes):
    source_df = materialize(build_scenario_feed(spark, ["AB-A"]))
    with settings(spark, LARGE_TABLE_CONF):
        plan_text = plan(build_history(source_df, SPEC, Versioning(deletes=deletes)))
    assert (plan_text.count(") Exchange"), plan_text.count(") Sort")) == (1, 1)
    assert "Python" not in plan_text and "NestedLoop" not in plan_text


def test_unused_columns_are_pruned(spark, plan, data_root):
    assert "notes" not in plan(vehicle_history_by_day(spark, f"{data_root}/sf0.001"))


def test_time_filters_are_pushed_down(spark, plan, data_root):
    expenses_df = read_table(spark, f"{data_root}/sf0.001", "bronze_expenses")
    assert "GreaterThan(meta_load_ts" in plan(
        find_pending_batches(expenses_df, "meta_load_ts", expenses_df)
    )
    january_spend_df = build_spend_to_date(expenses_df, date(2024, 1, 31))
    assert "LessThan(expense_ts,2024-02-01" in plan(january_spend_df)


@pytest.mark.parametrize("dtype", ["int", "boolean"])
def test_current_flag_filter_is_pushed_down(spark, plan, dtype):
    flags_df = materialize(
        spark.range(2).select(F.col("id").cast(dtype).alias("meta_is_current"))
    )
    assert "EqualTo(meta_is_current" in plan(flags_df.filter(is_current()))


def test_single_day_fact_scans_one_snapshot(spark, plan, data_root):
    table_names = ("bronze_vehicles", "bronze_expenses", "bronze_odometer")
    bronze_dfs = [
        read_table(spark, f"{data_root}/sf0.001", name) for name in table_names
    ]
    day = date(2024, 2, 29)
    assert "GreaterThanOrEqual(meta_load_ts,2024-02-29" in plan(
        build_daily_fact(*bronze_dfs, day, day)
    )


def test_latest_per_key_applies_partial_limit_before_shuffle(plan, skewed):
    assert "row_number(), 1, Partial" in plan(latest_per_key(skewed, ["key"], ["id"]))


def test_hot_key_is_deduplicated_to_one_row_per_step(skewed):
    deduplicated_df = deduplicate_skewed_keys(skewed, ["key"], "step", ["id"])
    assert collect_sorted_rows(deduplicated_df.filter("key = 0"), "id") == [
        (89994,),
        (89997,),
    ]
    assert deduplicated_df.filter("key != 0").count() == 60_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    left_df = skewed.selectExpr("if(id % 3 = 1, NULL, key) AS key", "step")
    lookup_df = spark.range(200).selectExpr("nullif(id div 2, 7) AS key", "id AS found")
    expected_df = left_df.join(lookup_df, "key", how)
    with settings(spark, LARGE_TABLE_CONF):
        assert collect_sorted_rows(
            salted_join(left_df, lookup_df, ["key"], how)
        ) == collect_sorted_rows(expected_df)


def test_salted_join_distributes_identical_rows_without_aqe(spark, skewed):
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            skewed.select("key"), skewed.groupBy("key").count(), ["key"]
        )
        rows_per_partition = collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(rows_per_partition) < (15_000,)


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, plan, skewed):
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = null_safe_skew_join(
            skewed, skewed.groupBy("key").agg(F.min("id").alias("first")), ["key"]
        )
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in plan(joined_df)


def test_outlier_detection_distributes_large_group_across_partitions(spark, skewed):
    values_df = skewed.selectExpr("id", "key", "if(id % 300 = 0, 1000D, 1D) AS value")
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}):
        outliers_df = find_group_outliers(values_df, "key", "value", center="mean")
        rows = collect_sorted_rows(outliers_df.select("id", F.spark_partition_id()))
    assert sorted(row_id for row_id, _ in rows) == list(range(0, 90_000, 300))
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < len(rows) / 2
    )


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_broadcast_if_small_respects_max_rows(spark, plan, skewed, size, is_broadcast):
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = skewed.join(
            broadcast_if_small(spark.range(size), max_rows=10), "id"
        )
        assert ("BroadcastExchange" in plan(joined_df)) == is_broadcast
        assert joined_df.count() == size


def test_as_of_join_distributes_events_with_same_key_and_timestamp(spark, skewed):
    events_df = skewed.selectExpr("id", "nullif(key, id) AS key", "9 AS time")
    versions_df = spark.range(1).selectExpr(
        "id AS key", "1 AS since", "'found' AS value"
    )
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = as_of_join(
            events_df, versions_df, ["key"], "time", "since", hot_key_rows=5_000
        )
        rows = collect_sorted_rows(joined_df.select(F.spark_partition_id(), "value"))
    matches_per_partition = Counter(
        partition_id for partition_id, value in rows if value
    )
    assert (len(rows), matches_per_partition.total()) == (90_000, 29_999)
    assert max(matches_per_partition.values()) < 15_000
