"""Tests for fleet models on a skewed mart where most dimension rows share one vehicle key."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_definition, connect_fleet_database, settings
from tidemark.fleet.analytics.usage import projected_contract_distances
from tidemark.fleet.quality.consumption import (
    consumers_above_segment_mean,
    fuel_baselines,
    heavy_consumers,
)
from tidemark.fleet.quality.integrity import repaired_fact_keys
from tidemark.fleet.tables import SCHEMAS
from tidemark.operators.skew import SKEWED_KEY_MIN_ROWS

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
HOTTEST_KEY_SQL = """
    SELECT suk_vehicle_key
    FROM fact_vehicle_daily_snapshot
    JOIN dim_vehicle v USING (suk_vehicle_key)
    JOIN dim_fleet_contract c USING (suk_vehicle_key)
    WHERE v.meta_is_current AND c.meta_is_current AND contract_status = 'Activo' AND km_limit > 0
        AND nm_fuel_l > 0 AND snapshot_date BETWEEN contract_start_date AND contract_end_date
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
"""
# Column in each dimension that gets a numeric suffix to keep the generated rows distinct.
NUMBERED_COLUMNS = {
    "dim_vehicle": "license_plate",
    "dim_fleet_contract": "buk_contract_code",
}


@pytest.fixture(scope="module")
def crowded_mart(data_root, tmp_path_factory):
    mart_dir = tmp_path_factory.mktemp("crowded")
    with connect_fleet_database(f"{data_root}/sf0.001") as conn:
        [(hot_key,)] = conn.sql(HOTTEST_KEY_SQL).fetchall()
        for table in SCHEMAS:
            query = f"FROM {table}"
            if column := NUMBERED_COLUMNS.get(table):
                query += f"""
                    UNION ALL
                    SELECT t.* REPLACE (concat({column}, '-', n) AS {column})
                    FROM {table} t, range({3 * SKEWED_KEY_MIN_ROWS}) numbers(n)
                    WHERE suk_vehicle_key = {hot_key} AND meta_is_current
                """
            conn.execute(f"COPY ({query}) TO '{mart_dir}/{table}.parquet'")
    return str(mart_dir)


@pytest.mark.parametrize(
    "model",
    [
        heavy_consumers,
        consumers_above_segment_mean,
        fuel_baselines,
        projected_contract_distances,
        repaired_fact_keys,
    ],
)
def test_hot_key_salting_preserves_results(spark, crowded_mart, model):
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert_matches_definition(spark, model, crowded_mart)
