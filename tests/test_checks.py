"""Tests for data quality checks, outlier detection and enforcement of blocking checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows
from tidemark import (
    BlockingCheckError,
    Check,
    Target,
    enforce,
    read_run_log,
    run_checks,
)
from tidemark.operators.checks import (
    ForbiddenReferenceRule,
    compare_counts,
    several_last_moves,
)
from tidemark.operators.outliers import find_group_outliers, find_outliers_iteratively
from tidemark.plans.run_reports import check_failures
from tidemark.sources.readers import create_literal_df


def make_measurements(spark, **values_by_group):
    rows = [
        (group, value) for group, values in values_by_group.items() for value in values
    ]
    return create_literal_df(
        spark, [*rows, (None, 1.0), (None, 1.1)], "group string, value double"
    )


def test_duplicate_last_move_check_counts_only_exact_flag_matches(spark):
    rows = [("a", 1, "Y"), ("a", 1, "Y"), ("a", 2, "Y"), ("a", 2, "y"), ("a", 2, None)]
    rows += [(None, None, "Y")] * 3
    moves_df = create_literal_df(
        spark, rows, "code string, part int, meta_is_last_move string"
    )
    assert collect_sorted_rows(several_last_moves(moves_df, ["code", "part"])) == [
        ("a", 1, 2),
        (None, None, 3),
    ]


def test_forbidden_reference_count_matches_violation_rows(spark):
    source_df = create_literal_df(spark, [[1], [1], [2], [None]], "key int")
    reference_df = create_literal_df(spark, [[1], [1], [1], [3], [None]], "key int")
    assert (
        collect_sorted_rows(
            ForbiddenReferenceRule(source_df, reference_df, "key").violations()
        )
        == [(1,)] * 6
    )
    assert ForbiddenReferenceRule(source_df, reference_df, "key").count() == 6
    assert (
        ForbiddenReferenceRule(source_df, reference_df.filter("key = 3"), "key").count()
        == 0
    )


@pytest.mark.parametrize(
    ("left", "right", "fails"), [(2, 1, False), (1, 1, True), (0, 0, True)]
)
def test_counts_are_compared_even_if_tables_are_empty(spark, left, right, fails):
    counts = {
        "a": (spark.range(left), F.count("*")),
        "b": (spark.range(right), F.count("*")),
    }
    assert (
        collect_sorted_rows(compare_counts(counts, F.col("a") <= F.col("b")))
        == [(left, right)] * fails
    )


def test_outlier_threshold_is_centered_on_zero_or_mean(spark):
    measurements_df = make_measurements(
        spark, spread=[2.0, 3.0, 4.0, None], alone=[99.0], equal=[0.1] * 10
    )
    zero_centered_df = find_group_outliers(measurements_df, "group", "value").select(
        "value", "upper_limit"
    )
    assert_same_rows(zero_centered_df, [(4.0, 3.0)] + [(0.1, 0.0)] * 10)
    assert find_group_outliers(
        measurements_df, "group", "value", center="mean"
    ).isEmpty()


def test_iterative_detection_finds_masked_outliers(spark):
    values = [1.0, 1.1] * 10 + [10.0, 1000.0]
    measurements_df = make_measurements(
        spark, masked=values, calm=[1.0, 2.0], alone=[9.0]
    )
    outliers_df = find_outliers_iteratively(measurements_df, "group", "value")
    assert collect_sorted_rows(outliers_df, "pass_no", "value") == [
        (1, 1000.0),
        (2, 10.0),
    ]


def test_enforce_raises_only_when_blocking_checks_fail_or_error(spark, path):
    passing_query = lambda: spark.range(0)
    failing_query = lambda: spark.range(2)
    checks = [
        Check("passes", passing_query, blocking=True),
        Check("fails", failing_query),
        Check("warns", failing_query, blocking=True, severity="warn"),
        Check("breaks", lambda: spark.table("not_there")),
    ]
    report_df = run_checks(spark, checks, path)
    enforce(report_df)
    assert collect_sorted_rows(
        report_df, "check_name", "violations", "status", "run_status"
    ) == [
        ("breaks", None, "error", "SUCCESSFUL"),
        ("fails", 2, "fail", "SUCCESSFUL"),
        ("passes", 0, "pass", "SUCCESSFUL"),
        ("warns", 2, "warn", "SUCCESSFUL"),
    ]

    checks += [
        Check("stops", failing_query, True),
        Check("halts", lambda: spark.table("not_there"), True),
    ]
    with pytest.raises(BlockingCheckError, match="failed: halts, stops$"):
        enforce(run_checks(spark, checks, path))
    assert (
        collect_sorted_rows(Target(spark, path).read(), "run_status")
        == [("FAILED",)] * 6
    )
    failures_df = check_failures(read_run_log(spark, f"{path}/run_log"))
    assert collect_sorted_rows(
        failures_df.filter("blocking_failures > 0"), "check_name"
    ) == [("stops",)]
