"""Streaming tests for out-of-order and duplicate data, restarts and micro-batch replay."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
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
from tests.support import OPEN_END_TIME, at, collect_sorted_rows
from tidemark import Deletes, Target, Type2, Versioning, catch_up
from tidemark.operators.scd2 import build_history
from tidemark.sources.readers import create_literal_df
from tidemark.streaming import arrivals, histories, tables


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a new landing file and return a stream of all files, one per micro-batch."""
    file_ids = count()

    def write_landing_file(df):
        df.coalesce(1).write.parquet(str(tmp_path / "landing" / str(next(file_ids))))
        return arrivals.read_landing_stream(
            spark, str(tmp_path / "landing"), FEED_SCHEMA, 1
        )

    return write_landing_file


@pytest.fixture
def places(path, tmp_path):
    return path, str(tmp_path / "checkpoint")


@pytest.fixture
def twice(monkeypatch):
    """Run a job, simulate a crash after it processes a micro-batch, then restart it."""

    def drain_and_crash(stream, checkpoint, process_batch, **options):
        def process_and_crash(batch_df):
            process_batch(batch_df)
            raise OSError("simulated crash")

        arrivals.drain(stream, checkpoint, process_and_crash, **options)

    def run_with_restart(job, *args, **kwargs):
        with monkeypatch.context() as patch:
            for module in (tables, histories):
                patch.setattr(module, "drain", drain_and_crash)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                job(*args, **kwargs)
        return job(*args, **kwargs)

    return run_with_restart


@pytest.fixture
def scanned_rows(spark, monkeypatch):
    """Return an accumulator that counts scanned micro-batch rows, including repeated scans."""
    counter = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: counter.add(1) or True, "boolean"
    ).asNondeterministic()

    def drain_and_count(stream, checkpoint, process_batch):
        arrivals.drain(
            stream, checkpoint, lambda df: process_batch(df.filter(count_row_udf()))
        )

    for module in (tables, histories):
        monkeypatch.setattr(module, "drain", drain_and_count)
    return counter


SNAPSHOT_LOAD = Type2(SPEC, Versioning(grain="instant", deletes=Deletes()))
TOTALS_SCHEMA = "loaded timestamp_ntz, line_count int"
FIRST_BATCH = [
    (3, "a", "C", at(3)),
    (3, "a", "C", at(3)),
    (4, "b", "A", at(1)),
    (5, None, "A", at(1)),
]
SECOND_BATCH = [(3, "a", "C", at(3)), (9, "a", "B", at(2)), (6, "b", None, at(1))]


def test_append_once_deduplicates_by_line_id(spark, deliver, places, twice):
    options = {"line_id": "line", "partition_by": "to_date(loaded)"}
    tables.append_once(deliver(feed(spark, FIRST_BATCH)), *places, **options)
    target = twice(
        tables.append_once, deliver(feed(spark, SECOND_BATCH)), *places, **options
    )
    assert collect_sorted_rows(target.read()) == sorted(set(FIRST_BATCH + SECOND_BATCH))


def test_append_once_scans_rows_with_line_ids_only_twice(
    spark, deliver, places, scanned_rows
):
    stream = deliver(feed(spark, FIRST_BATCH))
    tables.append_once(stream, *places, line_id="line", partition_by="to_date(loaded)")
    assert scanned_rows.value == 2 * len(FIRST_BATCH)


@pytest.mark.parametrize("partition_by", ["to_date(loaded)", None])
def test_append_once_keeps_null_timestamps_and_quarantines_null_line_ids(
    spark, deliver, places, partition_by
):
    null_time_row = (1, None, None, None)
    null_id_row = (None, "a", "A", at(1))

    def ingest(*rows):
        stream = deliver(feed(spark, rows))
        return tables.append_once(
            stream, *places, line_id="line", partition_by=partition_by
        )

    assert collect_sorted_rows(ingest().read()) == []
    assert not ingest(null_time_row, null_time_row).has("quarantine")
    assert (
        collect_sorted_rows(ingest(null_id_row, null_id_row).read("quarantine"))
        == [null_id_row] * 2
    )
    assert collect_sorted_rows(ingest(null_time_row).read()) == [null_time_row]


def test_late_row_does_not_overwrite_newer_row(spark, deliver, places, twice):
    options = {"keys": ["code"], "order": ["loaded", "line"], "partition_by": "code"}
    tables.keep_latest(deliver(feed(spark, FIRST_BATCH)), *places, **options)
    target = twice(
        tables.keep_latest, deliver(feed(spark, SECOND_BATCH)), *places, **options
    )
    assert collect_sorted_rows(target.read()) == [
        (3, "a", "C", at(3)),
        (6, "b", None, at(1)),
    ]


def test_totals_count_each_line_once(spark, deliver, places, twice):
    def build_stream(rows):
        return deliver(feed(spark, rows)).withColumn("lines", F.lit(1))

    measures = {"lines": F.sum, "loaded": F.min}
    options = {
        "line_id": "line",
        "keys": ["code"],
        "measures": measures,
        "partition_by": "code",
    }
    tables.keep_totals(build_stream(FIRST_BATCH), *places, **options)
    target = twice(
        tables.keep_totals,
        build_stream(SECOND_BATCH + FIRST_BATCH[-1:]),
        *places,
        **options,
    )
    assert collect_sorted_rows(target.read()) == [
        ("a", 2, at(2)),
        ("b", 2, at(1)),
        (None, 1, at(1)),
    ]


def test_aggregates_resume_from_checkpoint(spark, deliver, places, twice):
    def count_by_code(rows):
        return deliver(feed(spark, rows)).groupBy("code").count()

    tables.keep_aggregates(count_by_code(FIRST_BATCH), *places, keys=["code"])
    target = twice(
        tables.keep_aggregates, count_by_code(FIRST_BATCH[2:]), *places, keys=["code"]
    )
    assert collect_sorted_rows(target.read()) == [("a", 2), ("b", 2), (None, 2)]


def test_history_is_independent_of_arrival_order(spark, deliver, places, twice):
    source_df = build_scenario_feed(spark, generate_key_scenarios("AB?-", 4))
    load = Type2(SPEC, Versioning(grain="instant"))
    deliver(source_df.filter("day(loaded) IN (1, 4)"))
    histories.keep_history(deliver(source_df.filter("day(loaded) = 3")), *places, load)
    late_stream = deliver(source_df.filter("day(loaded) IN (2, 3)"))
    history_df = twice(histories.keep_history, late_stream, *places, load).read()
    expected_df = build_history(source_df, SPEC, load.versioning)
    assert collect_sorted_rows(history_df, *HISTORY_COLUMNS) == collect_sorted_rows(
        expected_df, *HISTORY_COLUMNS
    )


def test_snapshots_are_buffered_until_complete_and_applied_in_order(
    spark, deliver, places, twice
):
    load = Type2(SPEC, Versioning(grain="instant", deletes=Deletes()))
    day1_rows = [(1, "a", "A", at(1)), (2, "b", "A", at(1))]
    day2_rows = [(3, "a", "A", at(2)), (4, "b", "A", at(2))]
    day3_row = (5, "a", "A", at(3))

    def build_control_totals(*line_counts):
        rows = [(at(day), line_count) for day, line_count in enumerate(line_counts, 1)]
        return create_literal_df(spark, rows, "loaded timestamp_ntz, line_count int")

    def read_state():
        target = Target(spark, places[0])
        return target.progress, dict(
            collect_sorted_rows(target.read(), "code", "meta_valid_to")
        )

    stream = deliver(feed(spark, [*day1_rows, day2_rows[0], day2_rows[0], day3_row]))
    twice(
        histories.keep_snapshot_history,
        stream,
        build_control_totals(2, 2, 1),
        *places,
        load,
    )
    assert read_state() == (str(at(1)), {"a": OPEN_END_TIME, "b": OPEN_END_TIME})

    stream = deliver(feed(spark, [day2_rows[1]]))
    histories.keep_snapshot_history(stream, build_control_totals(2, 2), *places, load)
    assert read_state() == (str(at(2)), {"a": OPEN_END_TIME, "b": OPEN_END_TIME})

    histories.keep_snapshot_history(
        stream, build_control_totals(2, 2, 1, 0), *places, load
    )
    assert read_state() == (
        str(at(4)),
        {"a": at(4) - MILLISECOND, "b": at(3) - MILLISECOND},
    )


def test_complete_snapshots_are_scanned_once_excluding_catch_up(
    spark, deliver, places, scanned_rows, monkeypatch
):
    def catch_up_without_counting(*args, **kwargs):
        previous_count = scanned_rows.value
        target = catch_up(*args, **kwargs)
        scanned_rows.value = previous_count
        return target

    monkeypatch.setattr(histories, "catch_up", catch_up_without_counting)
    totals_df = create_literal_df(
        spark, [(at(1), 2), (at(3), 1), (at(4), 1)], TOTALS_SCHEMA
    )
    stream = deliver(feed(spark, FIRST_BATCH))
    target = histories.keep_snapshot_history(stream, totals_df, *places, SNAPSHOT_LOAD)
    assert (target.progress, collect_sorted_rows(target.read("waiting"))) == (
        str(at(3)),
        [],
    )
    assert scanned_rows.value == len(FIRST_BATCH)


def test_invalid_snapshot_rows_are_buffered_or_quarantined(spark, deliver, places):
    totals_df = create_literal_df(
        spark, [(at(1), 1), (at(2), 1), (None, 1)], TOTALS_SCHEMA
    )
    null_id_row = (None, "b", "A", at(2))
    null_time_row = (7, "c", "A", None)

    def ingest(*rows):
        stream = deliver(feed(spark, rows))
        target = histories.keep_snapshot_history(
            stream, totals_df, *places, SNAPSHOT_LOAD
        )
        return target.progress, collect_sorted_rows(target.read("waiting"))

    assert ingest() == (None, [])
    assert ingest((1, "a", "A", at(1)), null_id_row, null_time_row, null_time_row) == (
        str(at(1)),
        [null_id_row],
    )
    assert ingest((2, None, "A", at(2))) == (str(at(2)), [])
    target = Target(spark, places[0])
    assert collect_sorted_rows(target.read(), "code", "meta_valid_to") == [
        ("a", at(2) - MILLISECOND)
    ]
    assert collect_sorted_rows(
        target.read("quarantine"), "reason", "rejected_rows"
    ) == [
        ("late", 2),
        ("null_key", 1),
        ("null_line_id", 1),
    ]


def test_stream_preserves_batch_loaded_history(spark, deliver, places):
    batch_df = build_scenario_feed(spark, ["AB", "A-"])
    load = Type2(SPEC)
    catch_up(batch_df, places[0], load)
    stream = deliver(feed(spark, [(9, "new", "A", at(3))]))
    with pytest.raises(ValueError, match="not built by a stream"):
        histories.keep_history(stream, *places, load)
    history_df = histories.keep_history(stream, *places, load, batch_df).read()
    assert collect_sorted_rows(history_df, "code") == [
        ("A-",),
        ("AB",),
        ("AB",),
        ("new",),
    ]
