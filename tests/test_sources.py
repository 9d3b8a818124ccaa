"""Tests for target tables, scratch storage, seeds and catalog publishing."""

from __future__ import annotations

import csv
import io
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from tests.feeds import SPEC, feed
from tests.support import assert_same_rows, at, collect_sorted_rows
from tidemark import Descriptions, Target, Type1, catch_up, load_seed, publish_table
from tidemark.sources.catalog import read_descriptions
from tidemark.sources.readers import read_if_exists, read_source, create_literal_df
from tidemark.sources.scratch import materialize, scratch_folder, temporary_steps
from tidemark.sources.seeds import parse_seed, read_lines
from tidemark.sources.target import Write, append

# Synthetic lookup file with intentionally malformed rows.
SEED_CSV = """code,name,rate,since
A,"Van, ""long"" \\",7.5,2023-01-31
B, Água ,10,

#C,"",-0.25,2024-02-29
D,too few,1
E,too many,1,5,2023-01-01
F,comma,"41,5",2023-01-01
G,too large,10000,2023-01-01
H,impossible,1,2023-02-30
I,partial,1,2023-02
K,no such year,1,0000-01-01
J,trailing,1,2023-01-01,
"""


def numbers(spark, *rows):
    return create_literal_df(spark, rows, "part string, number int")


def test_commit_appends_overwrites_and_clears_partitions(spark, path):
    target = Target(spark, path)
    target.commit(
        rows=Write(numbers(spark, ("a/b=c", 1), (None, 2), ("x", 3), ("y", 4)), "part")
    )
    target.commit(rows=append(numbers(spark, ("x", 5)), "part"))
    target.commit(
        rows=Write(numbers(spark, (None, 6)), "part", replaces=[None, "a/b=c"])
    )
    assert_same_rows(
        Target(spark, path).read(), [("x", 3), ("y", 4), ("x", 5), (None, 6)]
    )
    assert len(target.unused_folders()) == 2
    assert all(Path(folder).exists() for folder in target.unused_folders())


def test_unused_folders_include_aborted_writes(spark, path):
    target = Target(spark, path)
    target.commit(
        rows=Write(numbers(spark, ("a", 1)), "part"), other=Write(spark.range(1))
    )
    Path(f"{path}/rows/_write=v2-aborted/_temporary").mkdir(parents=True)
    assert target.unused_folders() == [f"{path}/rows/_write=v2-aborted"]


def test_reads_have_snapshot_isolation(spark, path):
    Target(spark, path).commit(rows=Write(numbers(spark, ("a", 1))))
    snapshot_df = Target(spark, path).read()
    Target(spark, path).commit(
        rows=Write(snapshot_df.selectExpr("part", "number + 1 AS number"))
    )
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(Target(spark, path).read()),
    ) == ([("a", 1)], [("a", 2)])


def test_concurrent_commit_fails_for_stale_writer(spark, path):
    writer = Target(spark, path)
    stale_writer = Target(spark, path)
    writer.commit("2024-01-02")
    with pytest.raises(FileExistsError):
        stale_writer.commit("2024-01-03")
    writer.commit("2024-01-01")
    assert Target(spark, path).progress == "2024-01-02"


def test_append_rejects_schema_or_partitioning_mismatch(spark, path):
    target = Target(spark, path)
    df = numbers(spark, ("a", 1))
    target.create(df.schema, "part")
    with pytest.raises(ValueError, match="number:bigint"):
        target.commit(
            rows=append(df.selectExpr("part", "bigint(number) number"), "part")
        )
    with pytest.raises(ValueError, match="stored by part"):
        target.commit(rows=append(df, "number"))


def test_read_if_exists_returns_none_only_for_missing_tables(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "absent")) is None
    assert read_if_exists(spark, "absent") is None
    (tmp_path / "broken.parquet").write_text("made-up bytes that are no Parquet file")
    with pytest.raises(Py4JJavaError):
        read_if_exists(spark, str(tmp_path / "broken.parquet"))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "step")


def test_load_seed_casts_types_and_quarantines_malformed_lines(spark, tmp_path, path):
    (tmp_path / "seed.csv").write_text(SEED_CSV, encoding="utf-8")
    lines_df = read_lines(spark, str(tmp_path / "seed.csv"))
    for _ in range(2):
        target = load_seed(
            lines_df, path, "code string, name string, rate decimal(6,2), since date"
        )
    assert collect_sorted_rows(target.read()) == [
        ("#C", None, Decimal("-0.25"), date(2024, 2, 29)),
        ("A", 'Van, "long" \\', Decimal("7.50"), date(2023, 1, 31)),
        ("B", " Água ", Decimal("10.00"), None),
    ]
    rejected_rows = collect_sorted_rows(
        target.read("quarantine"), "line_text", "reason"
    )
    assert {text[0]: reason for text, reason in rejected_rows} == {
        **dict.fromkeys("DEJ", "wrong number of fields"),
        **dict.fromkeys("FG", "malformed rate"),
        **dict.fromkeys("HIK", "malformed since"),
    }


def test_csv_round_trip_preserves_seed_fields(spark):
    values = [
        None,
        " ",
        '"',
        '""',
        ",",
        '","',
        "\\",
        '\\"',
        " padded ",
        "#",
        "null",
        "\t",
        "🚗",
    ]
    rows = list(product(values, repeat=3))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b", "c"), *rows, (" ",), ("",)])
    numbered_lines = enumerate(buffer.getvalue().splitlines())
    lines_df = create_literal_df(spark, numbered_lines, "line_no int, line_text string")
    valid_df, rejected_df = parse_seed(lines_df, "a string, b string, c string")
    assert_same_rows(valid_df, rows)
    assert collect_sorted_rows(rejected_df, "line_text") == [(" ",), ('""',)]


def test_descriptions_are_optional_and_preserved_on_republish(spark, path):
    descriptions = Descriptions("It's; a \\ table", {"number": "Größe'; --"})
    publish_table(numbers(spark, ("a", 1)), "described", path)
    assert read_descriptions(spark, "described") == Descriptions()
    publish_table(numbers(spark, ("a", 2)), "described", path, descriptions)
    assert collect_sorted_rows(spark.table("described")) == [("a", 2)]
    for df in (numbers(spark, ("a", 3)), numbers(spark, ("a", 4)).drop("part")):
        publish_table(df, "described", path)
        assert read_descriptions(spark, "described") == descriptions
        assert collect_sorted_rows(spark.table("described")) == collect_sorted_rows(df)


def test_publish_does_not_overwrite_managed_table(spark, path):
    spark.range(1).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        publish_table(numbers(spark, ("a", 1)), "managed", path)


def test_empty_partition_value_does_not_become_null(spark, path):
    source_df = feed(spark, [(1, "", "A", at(1)), (2, "", "B", at(2))])
    for day in (1, 2):
        target = catch_up(source_df, path, Type1(SPEC, "code"), through=at(day))
    assert collect_sorted_rows(target.read(), "code", "meta_row_hash") == [("", "B")]


def test_read_source_by_path_excludes_overwritten_rows(spark, path):
    for row_count in (1, 2):
        Target(spark, path).commit(
            rows=Write(spark.range(row_count)), other=Write(spark.range(5))
        )
    counts = [
        read_source(spark, path + suffix).count() for suffix in ("", "/rows", "/other/")
    ]
    assert counts == [2, 2, 5]


def test_temporary_steps_deletes_tables_on_exit_unless_kept(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    with temporary_steps(spark):
        with temporary_steps(spark):
            temp_df = materialize(spark.range(1))
            retained_df = materialize(spark.range(1), keep=True)
        assert (exists(temp_df), exists(retained_df)) == (False, True)
    assert not exists(retained_df)
