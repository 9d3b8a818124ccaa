"""Detect and mitigate data skew in joins and window functions."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.rows import latest_per_key
from tidemark.sources.scratch import materialize

MAX_BROADCAST_ROWS = 100_000
SKEWED_KEY_MIN_ROWS = 5_000
KEY_BUCKETS = 16_384


@dataclass(frozen=True)
class SkewedKeys:
    """Keys with a disproportionate share of a table's rows. They affect partitioning, not results.

    Attributes:
        bucket: The hash bucket of a row's key.
        tasks: The number of tasks to spread each skewed bucket across.
    """

    bucket: Column
    tasks: Mapping[int, int]

    def include_row(self) -> Column:
        """Return a condition matching skewed keys and any keys that share a bucket with them."""
        return self.bucket.isin(*self.tasks)

    def tasks_for_row(self) -> Column:
        """Return the number of tasks to spread the row's key across."""
        entries = ", ".join(
            f"{bucket}, {num_tasks}" for bucket, num_tasks in self.tasks.items()
        )
        return F.when(
            self.include_row(), F.expr(f"map({entries})")[self.bucket]
        ).otherwise(1)


@dataclass(frozen=True)
class KeyHistogram:
    """A histogram of a table's keys over a fixed number of hash buckets.

    Attributes:
        key_hash: The hash of a row's key.
        sizes: The row count of each bucket.
        marks: A 64-bit bitmap per bucket, in which each key sets one bit.
    """

    key_hash: Column
    sizes: Mapping[int, int]
    marks: Mapping[int, int]

    def hot_keys(self, threshold: int = SKEWED_KEY_MIN_ROWS) -> SkewedKeys | None:
        """Return keys whose bucket exceeds ``threshold`` rows and twice the mean size, or None."""
        max_bucket_size = max(threshold, 2 * sum(self.sizes.values()) / KEY_BUCKETS)
        tasks = {
            bucket: math.ceil(size / max_bucket_size)
            for bucket, size in self.sizes.items()
            if size > max_bucket_size
        }
        return SkewedKeys(_hash_bucket(self.key_hash), tasks) if tasks else None

    def may_include_row(self) -> Column:
        """Return a Bloom filter condition that matches every key in the histogram.

        Few other keys match as long as the histogram covers under a million keys.
        """
        bitmaps_json = json.dumps(
            [self.marks.get(bucket, 0) for bucket in range(KEY_BUCKETS)]
        )
        bitmap = F.from_json(F.lit(bitmaps_json), "array<bigint>")[
            _hash_bucket(self.key_hash)
        ]
        return bitmap.bitwiseAND(_hash_bitmask(self.key_hash)) != 0


def take_census(
    rows: DataFrame, keys: Sequence[str], listed: str | None = None, limit: int = 0
) -> tuple[KeyHistogram, list]:
    """Return a histogram of ``keys`` and the ``limit`` smallest distinct values of ``listed``.

    Both come from a single pass that reads only those columns and shuffles very little data.
    """
    key_hash = F.hash(*[F.col(key).cast(rows.schema[key].dataType) for key in keys])
    value = F.col(listed) if listed else F.lit(None).cast("int")
    bucketed_df = rows.select(
        _hash_bucket(key_hash), value, _hash_bitmask(key_hash)
    ).toDF("bucket", "value", "mark")
    aggregates = F.count("*"), F.bit_or("mark")
    if listed:
        grouped_df = bucketed_df.groupingSets(
            [["bucket"], ["value"]], "bucket", "value"
        ).agg(*aggregates)
        counts_df = grouped_df.orderBy("value").limit(KEY_BUCKETS + 1 + limit)
    else:
        counts_df = bucketed_df.groupBy("bucket", "value").agg(*aggregates)
    arrow_table = counts_df.toArrow()
    bucket_stats = arrow_table.filter(arrow_table["bucket"].is_valid()).drop_columns(
        "value"
    )
    buckets, sizes, bitmaps = (
        column.to_numpy().tolist() for column in bucket_stats.columns
    )
    histogram = KeyHistogram(
        key_hash, dict(zip(buckets, sizes)), dict(zip(buckets, bitmaps))
    )
    return histogram, arrow_table["value"].drop_null().to_pylist()[:limit]


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int = SKEWED_KEY_MIN_ROWS
) -> SkewedKeys | None:
    """Return the skewed keys of ``rows``, or None if there are none."""
    return take_census(rows, keys)[0].hot_keys(threshold)


def deduplicate_skewed_keys(
    rows: DataFrame,
    keys: Sequence[str],
    batch: str | Column,
    order: Sequence[str | Column],
    census: KeyHistogram | None = None,
) -> DataFrame:
    """Deduplicate skewed keys to their latest row per ``batch``, spreading the work across tasks.

    Use this before a window partitioned by ``keys`` that needs only those rows. Other keys are
    left for the window to deduplicate, which saves them a shuffle. Pass a precomputed histogram
    as ``census`` to avoid recounting the keys.
    """
    skewed_keys = census.hot_keys() if census else find_skewed_keys(rows, keys)
    if skewed_keys is None:
        return rows
    is_skewed = skewed_keys.include_row()
    return rows.filter(~is_skewed).unionByName(
        latest_per_key(rows.filter(is_skewed), [*keys, batch], order)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | KeyHistogram | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting the skewed keys of ``rows`` to spread them across tasks.

    Supports inner and left joins whose join keys have the same types on both sides. Adaptive query
    execution (AQE) measures skew in compressed bytes, so it misses skew caused by duplicate rows.
    If ``rows`` is expensive to compute twice, pass ``key_source`` to detect skewed keys from
    instead; it may be a histogram of a subset of the join keys.
    """
    if _will_be_broadcast(lookup):
        skewed_keys = None
    elif isinstance(key_source, KeyHistogram):
        skewed_keys = key_source.hot_keys()
    else:
        skewed_keys = find_skewed_keys(rows if key_source is None else key_source, keys)
    if skewed_keys is None:
        joined_df = rows.join(lookup, list(keys), how)
    else:
        num_tasks = skewed_keys.tasks_for_row()
        salted_df = rows.withColumn("_salt", F.pmod(_salt(rows, keys), num_tasks))
        replicated_df = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_tasks - 1))
        )
        joined_df = salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
    return joined_df.select(
        *rows.columns, *[c for c in joined_df.columns if c not in rows.columns]
    )


def null_safe_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, letting Spark split skewed partitions of ``left``.

    Use this for derived rows that :func:`salted_join` would have to compute twice. AQE splits a
    skewed partition only if both sides are shuffled for the join itself, which is not the case for
    a side just grouped by the same keys. Null-safe keys are partitioned differently, so each side
    gets its own shuffle. Spark still broadcasts a side that turns out to be small.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(
    summary_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly compute a narrow summary and add a broadcast hint if it has at most ``max_rows``.

    Broadcasting avoids shuffling the other side of the join. A larger summary is materialized to a
    scratch table instead and joined like any other table.
    """
    head = summary_df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return materialize(summary_df)
    return F.broadcast(summary_df.sparkSession.createDataFrame(head, summary_df.schema))


def _hash_bucket(key_hash: Column) -> Column:
    return F.pmod(key_hash, F.lit(KEY_BUCKETS))


def _hash_bitmask(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(key_hash, 26)
    )


def _salt(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that varies within a key and, unlike a random one, is stable on task retries.

    The partition ID separates identical rows from different input partitions. The first hashable
    non-key column, usually an ID, separates rows within a partition.
    """
    hashable_columns = [
        name for name, dtype in rows.dtypes if name not in keys and "map<" not in dtype
    ]
    return F.hash(F.spark_partition_id(), *hashable_columns[:1])


def _will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within Spark's auto-broadcast threshold."""
    size_in_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_in_bytes)) <= sql_conf.autoBroadcastJoinThreshold()
