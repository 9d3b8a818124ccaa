"""Test as-of joins and interval operators against brute-force reference implementations."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import groupby

import pytest

from tests.support import OPEN_END_TIME, assert_same_rows, at
from tidemark.operators.intervals import find_fact_gaps
from tidemark.operators.temporal import as_of_join
from tidemark.sources.readers import create_literal_df


@pytest.mark.parametrize(
    "hot_key_rows", [10_000, 300, 0], ids=["none_hot", "one_hot", "all_hot"]
)
def test_as_of_join_matches_brute_force(spark, hot_key_rows):
    rng = random.Random(3)

    def generate_rows(count):
        times = [None] + [at(1) + timedelta(minutes=3 * step) for step in range(90)]
        keys = ["hot"] * 5 + ["a", "b", None]
        return [
            (row_id, rng.choice(keys), rng.choice(times)) for row_id in range(count)
        ]

    events = generate_rows(400) * 2 + [(-1, "unknown", at(2))]
    versions = [(*row, rng.choice([None, 1, 2])) for row in generate_rows(120)]

    def get_version_as_of(key, time):
        candidates = [
            v
            for v in versions
            if key and time and v[1] == key and v[2] and v[2] <= time
        ]
        return max(
            [(since, rank, value) for rank, _, since, value in candidates],
            default=[None] * 3,
        )

    joined_df = as_of_join(
        create_literal_df(spark, events, "event int, key string, time timestamp_ntz"),
        create_literal_df(
            spark, versions, "rank int, key string, since timestamp_ntz, value int"
        ),
        ["key"],
        "time",
        "since",
        tiebreak=["rank"],
        hot_key_rows=hot_key_rows,
    )
    assert_same_rows(
        joined_df, [(*event, *get_version_as_of(*event[1:])) for event in events]
    )


def test_finds_fact_gaps_across_long_date_range(spark):
    rng = random.Random(4)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(200)]
    history = [("always", 99, at(1, 0) - timedelta(days=9), OPEN_END_TIME)]
    for key in range(30):
        start = at(1, 0) + timedelta(days=rng.randrange(-20, 210))
        end = start + timedelta(days=rng.randrange(-5, 90))
        history.append((f"m{key % 12}", key, start, end))
    facts = {(key, day) for key in range(28) for day in days if rng.random() < 0.7}

    expected = []
    for member in {row[0] for row in history}:
        versions = [row for row in history if row[0] == member]
        gap_flags = [
            any(start.date() <= day <= end.date() for _, _, start, end in versions)
            and not any((row[1], day) in facts for row in versions)
            for day in days
        ]
        for is_gap, group in groupby(zip(gap_flags, days), key=lambda pair: pair[0]):
            gap_days = [day for _, day in group]
            expected += [(member, gap_days[0], gap_days[-1], len(gap_days))] * is_gap

    validity_schema = "meta_valid_from timestamp_ntz, meta_valid_to timestamp_ntz"
    gaps_df = find_fact_gaps(
        create_literal_df(spark, history, f"member string, key int, {validity_schema}"),
        create_literal_df(spark, facts, "key int, recorded date"),
        "member",
        "key",
        "recorded",
        days[0],
        days[-1],
    )
    assert ("always", days[0], days[-1], 200) in expected
    assert_same_rows(gaps_df, expected)
