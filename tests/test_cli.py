"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.feeds import HISTORY_COLUMNS, build_scenario_feed
from tests.support import at, collect_sorted_rows
from tidemark import Target
from tidemark.cli import main
from tidemark.fleet.tables import read_table
from tidemark.functions.times import now


def run(command):
    return main(command.split())


def test_load_status_and_publish(spark, tmp_path, path, capsys):
    build_scenario_feed(spark, ["AA-", "BBB"]).write.parquet(f"{tmp_path}/source")
    load_cmd = f"load type2 --source {tmp_path}/source --target {path} --time-column loaded --keys code"
    options = "--rename code=asset --grain instant --deletes day_before"
    assert (
        run(f"{load_cmd} {options} --batch 2024-01-01T06:00:00")
        == run(f"{load_cmd} {options}")
        == 0
    )
    assert run(f"publish --target {path} --name assets --describe asset=Code") == 0
    deleted_df = spark.table("assets").filter("asset = 'AA-'")
    assert collect_sorted_rows(deleted_df, *HISTORY_COLUMNS[2:]) == [(at(1), at(2), 1)]
    assert run(f"status --target {path}") == 0
    assert "loaded through 2024-01-03 06:00:00" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "load type2 --source a/b --target c --keys code",
        "load type2 --source a/b --target c --time-column t --keys code --deletes sometime",
        "merge-latest --source a/b --target c",
        "fleet daily-fact --data a --warehouse b",
    ],
)
def test_rejects_missing_or_invalid_arguments(command):
    with pytest.raises(SystemExit, match="2"):
        run(command)


def test_sql_files_run_as_models_and_checks(spark, tmp_path, path):
    queries = {
        "days": "SELECT explode(sequence(:first, :last)) AS day",
        "today": "SELECT day(:exec_date) AS number",
        "nothing": "SELECT 1 WHERE false",
    }
    for name, query in queries.items():
        (tmp_path / f"{name}.sql").write_text(query)

    assert (
        run(
            f"rebuild --sql {tmp_path}/today.sql --target {path}/a --exec-date 2024-01-09"
        )
        == 0
    )
    assert collect_sorted_rows(Target(spark, f"{path}/a").read()) == [(9,)]

    backfill_cmd = f"backfill --sql {tmp_path}/days.sql --target {path}/b --checkpoints {path} --job j"
    for exec_date in ("2024-01-02", "2024-01-04"):
        options = [
            "--schema",
            "day date",
            "--date-column",
            "day",
            "--exec-date",
            exec_date,
        ]
        assert main(backfill_cmd.split() + options) == 0
    assert [
        day.day for (day,) in collect_sorted_rows(Target(spark, f"{path}/b").read())
    ] == [2, 3, 4]

    check_cmd = (
        f"check --sql {tmp_path}/today.sql {tmp_path}/nothing.sql --target {path}/c"
    )
    assert (
        run(f"{check_cmd} --blocking nothing"),
        run(f"{check_cmd} --blocking today"),
    ) == (0, 1)
    with pytest.raises(ValueError, match="no checks named typo"):
        run(f"{check_cmd} --blocking typo")


def test_check_fails_on_violations_only_with_gate_flag(spark, fleet_data, path):
    check_cmd = f"fleet check --data {fleet_data['given']} --warehouse {path} --exec-date 2024-02-29"
    assert run(check_cmd) == 0
    assert run(f"{check_cmd} --gate") == 1
    assert Target(spark, f"{path}/gate_report").read().count() == 7


def test_daily_fact_is_built_and_checked(spark, fleet_data, path):
    path_args = f"--data {fleet_data['rough']} --warehouse {path} --checkpoints {path}/checkpoints"
    assert run(f"fleet daily-fact {path_args} --exec-date 2024-02-10 --check") == 0
    days = collect_sorted_rows(
        Target(spark, f"{path}/fact_vehicle_daily").read(), "snapshot_date"
    )
    assert {str(day) for (day,) in days} == {"2024-02-10"}
    assert Target(spark, f"{path}/fact_vehicle_daily_checks").read().count() == 2


def test_fleet_stream_and_model_commands(spark, fleet_data, path):
    data_dir = fleet_data["rough"]
    read_table(spark, data_dir, "bronze_odometer").write.parquet(f"{path}/landing")
    assert (
        run(
            f"fleet stream odometer-readings --landing {path}/landing --warehouse {path}"
        )
        == 0
    )
    assert not Target(spark, f"{path}/streamed_odometer_readings").read().isEmpty()
    assert (
        run(
            f"fleet model segments --data {data_dir} --warehouse {path} --output {path}/out"
        )
        == 0
    )
    stored_df = Target(spark, f"{path}/segments").read()
    assert collect_sorted_rows(
        spark.read.parquet(f"{path}/out")
    ) == collect_sorted_rows(stored_df)


def test_models_merges_and_checks_read_stored_tables_by_name(spark, tmp_path, path):
    build_scenario_feed(spark, ["AB", "AA"]).write.parquet(f"{tmp_path}/source")
    queries = {
        "latest": "SELECT code, meta_row_hash FROM history WHERE meta_is_current = 1",
        "changed": "SELECT code FROM gold WHERE meta_updated_at IS NOT NULL",
        "rejected": "SELECT * FROM history__quarantine",
        "unknown": "SELECT * FROM not_there",
    }
    for name, query in queries.items():
        (tmp_path / f"{name}.sql").write_text(query)
    load_cmd = f"load type2 --source {tmp_path}/source --time-column loaded --keys code --buckets 2"
    for day in (1, 2):
        assert (
            run(f"{load_cmd} --target {path}/history --through 2024-01-0{day}T06:00:00")
            == 0
        )
        rebuild_cmd = f"rebuild --sql {tmp_path}/latest.sql"
        assert run(f"{rebuild_cmd} --warehouse {path} --target {path}/now") == 0
        assert run(f"merge --source {path}/now --target {path}/gold --keys code") == 0
    sql_files = " ".join(f"{tmp_path}/{name}.sql" for name in queries)
    assert (
        run(f"check --sql {sql_files} --warehouse {path} --target {path}/report") == 0
    )
    report = collect_sorted_rows(
        Target(spark, f"{path}/report").read(), "check_name", "violations"
    )
    assert dict(report) == {"latest": 2, "changed": 1, "rejected": 0, "unknown": None}
    assert not spark.catalog.tableExists("history")


def test_scheduled_model_uses_current_time_and_exec_date_without_replay(
    spark, fleet_data, path
):
    start_time = now().replace(tzinfo=None)
    for name in ("booking_snapshots", "booking_loads", "pool_utilisation"):
        path_args = f"--data {fleet_data['rough']} --warehouse {path} --output {path}/out/{name}"
        assert run(f"fleet model {name} {path_args} --exec-date 2024-01-20") == 0

    def aggregate_output(name, agg_expr):
        return collect_sorted_rows(
            spark.read.parquet(f"{path}/out/{name}").selectExpr(agg_expr)
        )[0][0]

    assert aggregate_output("booking_snapshots", "min(meta_exec_date)") >= start_time
    assert aggregate_output("booking_loads", "min(meta_is_current)") == 1
    assert str(aggregate_output("pool_utilisation", "max(usage_date)")) <= "2024-01-20"
