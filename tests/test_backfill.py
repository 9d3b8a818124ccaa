"""Tests for date-partitioned marts: checkpoints, restarts, initialisation and restatement."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.support import collect_sorted_rows
from tidemark import (
    Checkpoint,
    DatedModel,
    Target,
    backfill,
    read_run_log,
    rebuild,
    restate,
)
from tidemark.sources.readers import create_literal_df

SCHEMA = "day date, amount int"


def day(day_of_month):
    return date(2024, 1, day_of_month)


def make_dated_model(spark, amounts_by_day):
    df = create_literal_df(
        spark,
        [(day(number), amount) for number, amount in amounts_by_day.items()],
        SCHEMA,
    )
    return DatedModel("mart", SCHEMA, "day", lambda start_date, end_date: df)


def read_amounts_by_day(spark, path):
    return {
        row_date.day: amount
        for row_date, amount in collect_sorted_rows(Target(spark, path).read())
    }


@pytest.fixture
def checkpoint(spark, tmp_path):
    return Checkpoint(spark, str(tmp_path), "job", "mart")


def test_first_run_builds_only_exec_date_and_later_runs_backfill_gaps(
    spark, path, checkpoint
):
    model = make_dated_model(spark, {1: 10, 2: 20, 3: 30, 5: 50, 6: 60})
    backfill(spark, model, path, checkpoint, exec_date="2024-01-02")
    assert read_amounts_by_day(spark, path) == {2: 20}
    target = backfill(spark, model, path, checkpoint, exec_date=day(5), days_per_pass=2)
    assert read_amounts_by_day(spark, path) == {2: 20, 3: 30, 5: 50}
    assert (
        backfill(spark, model, path, checkpoint, exec_date=day(3)).version
        == target.version
    )
    assert checkpoint.last_date == day(5)


def test_checkpoints_are_monotonic_and_scoped_by_job_and_model(
    spark, tmp_path, checkpoint
):
    checkpoint.advance(day(5))
    checkpoint.advance(day(4))
    assert Checkpoint(spark, str(tmp_path), "job", "mart").last_date == day(5)
    assert Checkpoint(spark, str(tmp_path), "job", "other").last_date is None
    assert Checkpoint(spark, str(tmp_path), "other", "mart").last_date is None
    with pytest.raises(ValueError, match="checkpoint location"):
        Checkpoint(spark, " ", "job", "mart")


def test_crash_between_write_and_checkpoint_does_not_duplicate_rows(
    spark, path, checkpoint, monkeypatch
):
    def simulate_crash(_):
        raise OSError("simulated crash")

    checkpoint.advance(day(1))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(checkpoint, "advance", simulate_crash)
        backfill(
            spark,
            make_dated_model(spark, {2: 20, 3: 30}),
            path,
            checkpoint,
            exec_date=day(3),
        )
    mart_df = backfill(
        spark, make_dated_model(spark, {2: 21}), path, checkpoint, exec_date=day(3)
    ).read()
    assert collect_sorted_rows(mart_df) == [(day(2), 21)]


def test_missing_source_is_allowed_only_when_initialising(spark, path, checkpoint):
    model = replace(
        make_dated_model(spark, {}),
        build=lambda start_date, end_date: spark.table("not_there"),
    )
    mart_df = backfill(
        spark, model, path, checkpoint, exec_date=day(1), initialise=True
    ).read()
    assert mart_df.dtypes == [("day", "date"), ("amount", "int")]
    assert checkpoint.last_date is None
    with pytest.raises(AnalysisException):
        backfill(spark, model, path, checkpoint, exec_date=day(1))


def test_restate_overwrites_only_published_dates_that_changed(spark, path, checkpoint):
    checkpoint.advance(day(1))
    before = backfill(
        spark,
        make_dated_model(spark, {2: 20, 3: 30}),
        path,
        checkpoint,
        exec_date=day(4),
    )
    model = make_dated_model(spark, {2: 20, 3: 31, 4: 40, 5: 50})
    candidates_df = model.build(day(1), day(5))
    changes_df = restate(model, path, checkpoint, candidates_df, keys=[])
    assert collect_sorted_rows(changes_df, "day", "old.amount") == [
        (day(3), 30),
        (day(4), None),
    ]
    assert read_amounts_by_day(spark, path) == {2: 20, 3: 31, 4: 40}
    after = Target(spark, path)
    assert set(before.read(partitions=[day(2)]).inputFiles()) < set(
        after.read().inputFiles()
    )
    assert restate(model, path, checkpoint, candidates_df, keys=[]).isEmpty()
    assert (Target(spark, path).version, checkpoint.last_date) == (
        after.version,
        day(4),
    )


def test_failed_rebuild_is_logged_and_preserves_existing_table(spark, path):
    rebuild(spark, path, lambda: spark.range(2), exec_date=day(1))
    with pytest.raises(AnalysisException):
        rebuild(spark, path, lambda: spark.table("not_there"), exec_date=day(2))
    assert Target(spark, path).read().count() == 2
    run_log_df = read_run_log(spark, f"{path}/run_log").filter("status != 'RUNNING'")
    assert collect_sorted_rows(run_log_df, "exec_date", "status") == [
        ("2024-01-01", "SUCCESSFUL"),
        ("2024-01-02", "FAILED"),
    ]
