"""A small keyed feed and a pure-Python, batch-by-batch reference implementation for the loads."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tests.support import OPEN_END_TIME, at
from tidemark import LoadSpec, Versioning
from tidemark.sources.readers import create_literal_df

FEED_SCHEMA = "line bigint, code string, meta_row_hash string, loaded timestamp_ntz"
SPEC = LoadSpec(keys="code", time_column="loaded", line_id="line")
HISTORY_COLUMNS = (
    "code",
    "meta_row_hash",
    "meta_valid_from",
    "meta_valid_to",
    "meta_is_current",
)

DAILY_BATCH_TIMES = (at(1), at(2), at(3), at(4))
ABSENT, UNHASHED = "-", "?"
DAY = timedelta(days=1)
MILLISECOND = timedelta(milliseconds=1)


def feed(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a feed DataFrame from (line ID, code, row hash, batch time) tuples."""
    return create_literal_df(spark, rows, FEED_SCHEMA)


def generate_key_scenarios(symbols: str, num_batches: int) -> list[str]:
    """Return all scenarios for a key, with a hash letter, ``ABSENT`` or ``UNHASHED`` per batch."""
    return ["".join(scenario) for scenario in product(symbols, repeat=num_batches)]


def build_scenario_feed(
    spark: SparkSession,
    scenarios: Iterable[str],
    batch_times: Sequence[datetime] = DAILY_BATCH_TIMES,
) -> DataFrame:
    """Build a feed with one key per scenario, using the scenario string as the key."""
    rows = [
        (scenario, None if symbol == UNHASHED else symbol, batch_time)
        for scenario in scenarios
        for symbol, batch_time in zip(scenario, batch_times)
        if symbol != ABSENT
    ]
    return feed(spark, [(line_id, *row) for line_id, row in enumerate(rows)])


@dataclass
class _Version:
    code: str
    row_hash: str
    valid_from: datetime
    valid_to: datetime
    is_current: int
    written_at: datetime


def replay(
    scenario: str,
    batch_times: Sequence[datetime],
    versioning: Versioning,
    get_write_time: Callable[[datetime], datetime],
) -> list[tuple]:
    """Replay a key's batches and return ``HISTORY_COLUMNS`` and the write time per SCD2 version."""
    versions: list[_Version] = []
    delete_policy = versioning.deletes
    step = DAY if versioning.grain == "day" else MILLISECOND
    for symbol, batch_time in zip(scenario, batch_times):
        latest = versions[-1] if versions else None
        is_open = latest is not None and latest.valid_to == OPEN_END_TIME
        if symbol == ABSENT and is_open and delete_policy:
            if delete_policy.guard == "none" or latest.written_at < batch_time:
                latest.valid_to = batch_time - (
                    DAY if delete_policy.dated == "day_before" else MILLISECOND
                )
                latest.written_at = get_write_time(batch_time)
        if symbol in (ABSENT, UNHASHED) or (is_open and symbol == latest.row_hash):
            continue
        if latest and not is_open and delete_policy.on_return == "ignore":
            continue
        valid_from = (
            batch_time.replace(hour=0) if versioning.grain == "day" else batch_time
        )
        if latest:
            latest.is_current = 0
        if is_open:
            latest.valid_to = (
                valid_from if versioning.bounds == "half_open" else valid_from - step
            )
        versions.append(
            _Version(
                scenario,
                symbol,
                valid_from,
                OPEN_END_TIME,
                1,
                get_write_time(batch_time),
            )
        )
    return [astuple(version) for version in versions]
