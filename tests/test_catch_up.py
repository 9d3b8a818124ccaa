"""Tests for the catch-up job: progress tracking, restarts, quarantine, failures and the run log."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.feeds import (
    FEED_SCHEMA,
    HISTORY_COLUMNS,
    MILLISECOND,
    SPEC,
    feed,
    generate_key_scenarios,
    build_scenario_feed,
)
from tests.support import at, collect_sorted_rows
from tidemark import (
    Deletes,
    Projection,
    Target,
    Type2,
    Versioning,
    catch_up,
    read_run_log,
)
from tidemark.cli import LOAD_KINDS
from tidemark.operators.batches import find_pending_batches
from tidemark.operators.scd2 import build_history
from tidemark.operators.screening import DuplicateKeyError
from tidemark.plans.catch_up import (
    EarlierBatchError,
    adopt,
    load_batch,
    repair_history,
    screen_batches,
)
from tidemark.plans.run_reports import model_metrics, outstanding_dates
from tidemark.sources.files import Folder
from tidemark.sources.readers import create_literal_df

SNAPSHOT_LOAD = Type2(SPEC, Versioning(grain="instant", deletes=Deletes()))
DIRTY_ROWS = [
    (1, "k", "A", at(1)),
    (1, "k", "A", at(1)),
    (2, "k", "B", at(1)),
    (2, "k", "B", at(1)),
    (2, "k", "B", at(1)),
    (3, "k", None, at(1)),
    (4, None, None, at(1)),
    (5, "", "A", at(1)),
]


def read_run_statuses(spark, path):
    run_log_df = read_run_log(spark, f"{path}/run_log").filter("status != 'RUNNING'")
    return collect_sorted_rows(run_log_df, "exec_date", "status")


def test_empty_source_creates_table_with_schema(spark, path):
    target = catch_up(feed(spark, []), path, SNAPSHOT_LOAD)
    assert target.progress is None
    assert dict(Target(spark, path).read().dtypes)["meta_valid_to"] == "timestamp_ntz"


def test_rejects_missing_keys_or_target_path(spark):
    with pytest.raises(ValueError, match="requires keys"):
        Type2(replace(SPEC, keys=()))
    with pytest.raises(ValueError, match="target path"):
        catch_up(feed(spark, []), "", SNAPSHOT_LOAD)


@pytest.mark.parametrize("kind", LOAD_KINDS)
def test_metadata_columns_never_overwrite_source_columns(spark, path, kind):
    source_df = build_scenario_feed(spark, ["A"]).withColumn(
        "meta_exec_date", F.col("loaded")
    )
    spec = replace(SPEC, keys=["code", "line"], surrogate_key="id")
    with pytest.raises(ValueError, match="exclude or rename"):
        catch_up(source_df, path, LOAD_KINDS[kind](spec))
    renamed_spec = replace(
        spec, projection=Projection(rename={"meta_exec_date": "sent_at"})
    )
    assert {"sent_at", "meta_exec_date"} < set(
        LOAD_KINDS[kind](renamed_spec).shape(source_df).columns
    )


def test_incremental_loads_and_restarts_match_full_rebuild(spark, path):
    source_df = build_scenario_feed(spark, generate_key_scenarios("AB-", 4))
    assert catch_up(source_df, path, SNAPSHOT_LOAD, through=at(1)).progress == str(
        at(1)
    )
    target = catch_up(source_df, path, SNAPSHOT_LOAD, batches_per_pass=2)
    expected_df = build_history(source_df, SPEC, SNAPSHOT_LOAD.versioning)
    assert collect_sorted_rows(target.read(), *HISTORY_COLUMNS) == collect_sorted_rows(
        expected_df, *HISTORY_COLUMNS
    )
    assert catch_up(source_df, path, SNAPSHOT_LOAD).version == target.version
    assert read_run_statuses(spark, path) == [
        (str(at(day)), "SUCCESSFUL") for day in (1, 2, 3, 4)
    ]


def test_daily_load_processes_only_completed_days(spark, path, monkeypatch):
    source_df = build_scenario_feed(spark, ["ABC"], [at(1), at(2), at(2, 18)])
    load = Type2(replace(SPEC, by_day=True))
    monkeypatch.setattr("tidemark.functions.times.now", lambda: at(2, 12))
    assert (
        catch_up(source_df.filter("hour(loaded) < 12"), path, load).progress
        == "2024-01-01"
    )
    monkeypatch.setattr("tidemark.functions.times.now", lambda: at(3))
    assert collect_sorted_rows(
        catch_up(source_df, path, load).read(), "meta_row_hash"
    ) == [("A",), ("C",)]


def test_superseded_versions_are_never_rewritten(spark, path):
    source_df = build_scenario_feed(spark, ["ABA"])
    target = catch_up(source_df, path, SNAPSHOT_LOAD, through=at(2))
    superseded_files = target.read(partitions=["2024-01"]).inputFiles()
    assert superseded_files and set(superseded_files) < set(
        catch_up(source_df, path, SNAPSHOT_LOAD).read().inputFiles()
    )


def test_empty_expected_snapshot_deletes_existing_keys(spark, path):
    expected_batches_df = create_literal_df(spark, [[at(2)]], "batch timestamp_ntz")
    target = catch_up(
        build_scenario_feed(spark, ["A"]),
        path,
        SNAPSHOT_LOAD,
        expected=expected_batches_df,
    )
    assert collect_sorted_rows(target.read(), *HISTORY_COLUMNS[3:]) == [
        (at(2) - MILLISECOND, 1)
    ]
    assert target.progress == str(at(2))


def test_crash_before_commit_leaves_target_unchanged(spark, path, monkeypatch):
    source_df = build_scenario_feed(spark, ["AB"])
    catch_up(source_df, path, SNAPSHOT_LOAD, through=at(1))
    original_add = Folder.add

    def fail_on_state_write(folder, name, text):
        if '"tables"' in text:
            raise OSError("simulated crash")
        original_add(folder, name, text)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "add", fail_on_state_write)
        catch_up(source_df, path, SNAPSHOT_LOAD)
    assert collect_sorted_rows(Target(spark, path).read(), "meta_row_hash") == [("A",)]
    assert collect_sorted_rows(
        catch_up(source_df, path, SNAPSHOT_LOAD).read(), "meta_row_hash"
    ) == [("A",), ("B",)]


def test_job_stops_at_first_failed_batch(spark, path):
    int_projection = Projection(
        expressions={"meta_row_hash": "cast(meta_row_hash as int)"}
    )
    build_scenario_feed(spark, ["12x4"]).write.parquet(f"{path}-source")
    source_df = spark.read.parquet(f"{path}-source")
    with pytest.raises(PySparkException):
        catch_up(source_df, path, Type2(replace(SPEC, projection=int_projection)))
    assert collect_sorted_rows(Target(spark, path).read(), "meta_row_hash") == [
        (1,),
        (2,),
    ]
    assert [status for _, status in read_run_statuses(spark, path)] == [
        "SUCCESSFUL",
        "SUCCESSFUL",
        "FAILED",
    ]

    run_log_df = read_run_log(spark, f"{path}/run_log")
    assert collect_sorted_rows(
        outstanding_dates(run_log_df, date(2024, 1, 3)), "run_date"
    ) == [(date(2024, 1, 3),)]
    assert collect_sorted_rows(
        model_metrics(run_log_df).agg(F.sum("successes"), F.sum("failures"))
    ) == [(2, 1)]


def test_rejected_rows_are_quarantined_with_a_reason(spark, path):
    target = catch_up(feed(spark, DIRTY_ROWS), path, Type2(SPEC))
    assert collect_sorted_rows(target.read(), "line") == [(2,), (5,)]
    assert collect_sorted_rows(
        target.read("quarantine"), "line.line", "reason", "rejected_rows"
    ) == [
        (1, "outranked", 2),
        (2, "copy", 2),
        (3, "null_hash", 1),
        (4, "null_key", 1),
    ]


def test_accepted_and_rejected_counts_sum_to_source_count(spark, path):
    target = screen_batches(feed(spark, [*DIRTY_ROWS, (6, "k", "A", None)]), path, SPEC)
    rejected_counts = dict(
        collect_sorted_rows(target.read("quarantine"), "reason", "rejected_rows")
    )
    assert rejected_counts["null_time"] == 1
    assert target.read().count() + sum(rejected_counts.values()) == len(DIRTY_ROWS) + 1


def test_strict_loads_raise_on_duplicate_keys(spark, path):
    source_df = feed(spark, DIRTY_ROWS)
    with pytest.raises(DuplicateKeyError):
        screen_batches(source_df, path, SPEC, strict=True)
    with pytest.raises(DuplicateKeyError):
        catch_up(source_df, path, Type2(replace(SPEC, line_id=None)))
    assert Target(spark, path).progress is None


def test_line_id_column_is_optional(spark, path):
    source_df = build_scenario_feed(spark, ["AAB"]).drop("line")
    target = catch_up(source_df, path, Type2(replace(SPEC, line_id=None)))
    assert collect_sorted_rows(target.read(), "meta_row_hash", "meta_is_current") == [
        ("A", 0),
        ("B", 1),
    ]


def test_timezone_aware_batches_stay_distinct_across_dst_fall_back(spark, path):
    batch_times = [
        datetime(2024, 11, 3, hour, 30, tzinfo=timezone.utc) for hour in (5, 6)
    ]
    rows = [(1, "k", "A", batch_times[0]), (2, "other", "A", batch_times[1])]
    source_df = create_literal_df(
        spark, rows, FEED_SCHEMA.replace("timestamp_ntz", "timestamp")
    )
    catch_up(source_df, path, SNAPSHOT_LOAD, through=batch_times[0])
    history_df = catch_up(source_df, path, SNAPSHOT_LOAD).read().filter("code = 'k'")
    assert collect_sorted_rows(history_df, *HISTORY_COLUMNS[2:4]) == [
        (batch_times[0], batch_times[1] - MILLISECOND)
    ]


def test_unresolved_column_error_is_not_retried_per_batch(spark, path):
    with pytest.raises(AnalysisException):
        catch_up(
            build_scenario_feed(spark, ["ABAB"]),
            path,
            Type2(replace(SPEC, hash_column="typo")),
        )
    assert read_run_statuses(spark, path) == [(str(at(1)), "FAILED")]


def test_pending_batches_for_populated_empty_and_missing_targets(spark):
    pre_1900_time = datetime(1899, 1, 1)
    source_df = build_scenario_feed(
        spark, ["AAAA", "--BB"], [pre_1900_time, at(1), at(2), at(3)]
    )
    target_df = source_df.filter(F.day("loaded") == 2).withColumnRenamed(
        "loaded", "stored_at"
    )
    assert collect_sorted_rows(
        find_pending_batches(source_df, "loaded", target_df, "stored_at")
    ) == [(at(3), 1, 2)]
    assert find_pending_batches(source_df, "loaded", source_df.limit(0)).count() == 3
    assert collect_sorted_rows(find_pending_batches(source_df, "loaded", None))[0] == (
        pre_1900_time,
        1,
        1,
    )


def test_repair_merges_late_arriving_rows_idempotently(spark, path):
    source_df = build_scenario_feed(spark, ["ABA", "ABB", "A-C"])
    load = Type2(SPEC, Versioning(grain="instant"))
    is_late = F.day("loaded") == 2
    catch_up(source_df.filter(~is_late), path, load, written_at=at(10))
    revisions_df = repair_history(
        source_df, source_df.filter(is_late), path, load, written_at=at(11)
    )
    assert collect_sorted_rows(
        revisions_df.select("code", F.day("loaded"), "action")
    ) == [
        ("ABA", 1, "update"),
        ("ABA", 2, "insert"),
        ("ABA", 3, "insert"),
        ("ABB", 1, "update"),
        ("ABB", 2, "insert"),
        ("ABB", 3, "delete"),
    ]
    target = Target(spark, path)
    expected_df = build_history(source_df, SPEC, load.versioning)
    assert collect_sorted_rows(target.read(), *HISTORY_COLUMNS) == collect_sorted_rows(
        expected_df, *HISTORY_COLUMNS
    )
    assert (
        collect_sorted_rows(target.read().filter("code = 'A-C'"), "meta_exec_date")
        == [(at(10),)] * 2
    )
    assert repair_history(source_df, source_df.filter(is_late), path, load).isEmpty()
    assert Target(spark, path).version == target.version


@pytest.mark.parametrize(
    "late", ["line % 3 = 1", "day(loaded) = 2"], ids=["lines", "snapshot"]
)
def test_repair_reverts_and_adds_deletes(spark, path, late):
    source_df = build_scenario_feed(spark, generate_key_scenarios("AB-", 3))
    catch_up(source_df.filter(f"NOT ({late})"), path, SNAPSHOT_LOAD)
    repair_history(source_df, source_df.filter(late), path, SNAPSHOT_LOAD)
    expected_df = build_history(source_df, SPEC, SNAPSHOT_LOAD.versioning)
    assert collect_sorted_rows(
        Target(spark, path).read(), *HISTORY_COLUMNS
    ) == collect_sorted_rows(expected_df, *HISTORY_COLUMNS)


@pytest.mark.parametrize(
    "load",
    [Type2(SPEC), Type2(replace(SPEC, by_day=True), Versioning(bounds="half_open"))],
    ids=["batches", "days"],
)
def test_repair_does_not_rewrite_older_monthly_partitions(spark, path, load):
    batch_times = [
        datetime(2023, 6, 2),
        datetime(2023, 6, 9),
        at(5, 1),
        at(5, 2),
        at(5, 3),
        at(6),
    ]
    source_df = build_scenario_feed(
        spark, generate_key_scenarios("AB-", len(batch_times)), batch_times
    )
    is_late = F.col("loaded") == str(at(5, 3))
    june_files = (
        catch_up(source_df.filter(~is_late), path, load)
        .read(partitions=["2023-06"])
        .inputFiles()
    )
    repair_history(source_df, source_df.filter(is_late), path, load)
    repaired_df = Target(spark, path).read()
    expected_df = build_history(source_df, load.spec, load.versioning)
    assert collect_sorted_rows(repaired_df, *HISTORY_COLUMNS) == collect_sorted_rows(
        expected_df, *HISTORY_COLUMNS
    )
    assert june_files and set(june_files) < set(repaired_df.inputFiles())


def test_catch_up_resumes_from_adopted_history(spark, path):
    source_df = build_scenario_feed(spark, ["ABA", "A-B"])
    existing_df = build_history(source_df.filter("day(loaded) < 3"), SPEC, Versioning())
    with pytest.raises(ValueError, match="requires loaded_through"):
        adopt(existing_df, path, SNAPSHOT_LOAD)
    assert adopt(existing_df, path, Type2(SPEC)).progress == str(at(2))
    history_df = catch_up(source_df, path, Type2(SPEC)).read()
    expected_df = build_history(source_df, SPEC, Versioning())
    assert collect_sorted_rows(history_df, *HISTORY_COLUMNS) == collect_sorted_rows(
        expected_df, *HISTORY_COLUMNS
    )
    with pytest.raises(ValueError, match="already loaded"):
        adopt(existing_df, path, Type2(SPEC))


def test_null_line_id_is_quarantined_without_closing_current_version(spark, path):
    rows = [(1, "a", "h", at(1)), (None, "a", "g", at(2)), (None, "b", "h", at(2))]
    target = catch_up(feed(spark, [*rows, (None, "b", "i", at(2))]), path, Type2(SPEC))
    assert collect_sorted_rows(target.read(), "line", "meta_is_current") == [(1, 1)]
    rejected_rows = collect_sorted_rows(
        target.read("quarantine"), "line.meta_row_hash", "reason"
    )
    assert rejected_rows == [(row_hash, "null_line_id") for row_hash in "ghi"]


def test_out_of_order_batch_requires_skip_earlier(spark, path):
    source_df = build_scenario_feed(spark, ["ABC"])
    load = Type2(SPEC)
    catch_up(source_df, path, load, through=at(1))
    with pytest.raises(EarlierBatchError, match=str(at(2))):
        load_batch(source_df, path, load, at(3))
    assert Target(spark, path).progress == str(at(1))
    history_df = load_batch(source_df, path, load, at(3), skip_earlier=True).read()
    assert collect_sorted_rows(history_df, "meta_row_hash") == [("A",), ("C",)]


@pytest.mark.parametrize(
    "versioning",
    [
        SNAPSHOT_LOAD.versioning,
        Versioning(deletes=Deletes(dated="day_before")),
        Versioning(deletes=Deletes(on_return="ignore")),
        Versioning(bounds="half_open", deletes=Deletes()),
    ],
    ids=["instant", "day_before", "no_return", "half_open"],
)
def test_late_snapshot_repair_does_not_require_source_rows_from_earlier_days(
    spark, path, versioning
):
    batch_times = [at(1), at(2), at(3, 0), at(3, 12), at(4)]
    source_df = build_scenario_feed(
        spark, generate_key_scenarios("AB-", 5), batch_times
    )
    load = Type2(SPEC, versioning)
    is_late = F.col("loaded") == str(at(3, 12))
    catch_up(source_df.filter(~is_late), path, load)
    repair_history(
        source_df.filter("day(loaded) >= 3"), source_df.filter(is_late), path, load
    )
    expected_df = build_history(source_df, SPEC, versioning)
    assert collect_sorted_rows(
        Target(spark, path).read(), *HISTORY_COLUMNS
    ) == collect_sorted_rows(expected_df, *HISTORY_COLUMNS)
