"""Tests comparing corpus queries with their SQL definitions, where one exists."""

from __future__ import annotations

import duckdb
import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from tidemark.fleet.definitions import get_sql_definition
from tidemark.llm.queries import benchmark_overlaps, quality_verdicts


@pytest.mark.parametrize("query", [benchmark_overlaps, quality_verdicts])
def test_query_matches_sql_definition(spark, data_root, query):
    data_dir = f"{data_root}/sf0.001"
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = conn.sql(get_sql_definition(query)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_sorted_rows(expected))
