"""Helpers for writing intermediate tables and joining results back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import materialize

# The columns produced by :func:`row_key`. They are never null, and sort rows by id, null ids last.
ROW_KEY_COLUMNS = ["id", "digest"]

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def row_key(
    id_column: str = "doc_id", content_columns: Sequence[str] = ("text",)
) -> list[Column]:
    """Build a key that distinguishes rows even with null or duplicate ids. Equal rows share it."""
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(id_column, *content_columns).alias("digest"),
    ]


def nest_row(df: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` and nest the input columns in a ``row`` struct to avoid name clashes."""
    return df.select(*columns, F.struct("*").alias("row"))


def unnest_row(nested_df: DataFrame, **added: Column) -> DataFrame:
    """Flatten the ``row`` struct and include ``added``, replacing columns with the same name."""
    field_names = nested_df.schema["row"].dataType.names
    row_columns = [
        (
            added.pop(name.lower()).alias(name.lower())
            if name.lower() in added
            else F.col("row")[name].alias(name)
        )
        for name in field_names
    ]
    return nested_df.select(
        *row_columns, *[column.alias(name) for name, column in added.items()]
    )


def write_intermediate(df: DataFrame, keep: bool = False) -> DataFrame:
    """Materialize a compressed intermediate table and clean up its shuffle files immediately.

    If ``keep`` is true, the table outlives the innermost ``temporary_steps`` block.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, keep, **_COMPRESSION_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting skewed keys. ``df`` should be cheap to compute.

    The lookup is materialized first so that Spark knows its size and can split the join further.
    """
    return salted_join(df, write_intermediate(lookup_df), [join_key], how)
