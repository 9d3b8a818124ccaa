"""Surrogate keys and change hashes.

Keys are derived only from the row's values, so they require no sequence, lookup or shuffle and
are stable across rebuilds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tidemark.functions.times import format_timestamp_seconds

# The default JSON options would drop microseconds and use the session time zone.
_LOSSLESS_JSON = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def key_text(keys: Sequence[str]) -> Column:
    """Concatenate the non-null key values with commas, then trim and uppercase the result."""
    return F.upper(
        F.trim(F.concat_ws(",", *[F.col(key).cast("string") for key in keys]))
    )


def business_key(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of a natural key, ignoring case and leading or trailing spaces."""
    return F.xxhash64(key_text(keys))


def version_key(keys: Sequence[str], valid_from: Column) -> Column:
    """Return a 64-bit hash of a natural key and its version's ``valid_from``, to the second."""
    return F.xxhash64(
        F.concat(key_text(keys), F.lit("|"), format_timestamp_seconds(valid_from))
    )


def content_key(
    df: DataFrame, columns: Sequence[str], *extra_columns: Column
) -> Column:
    """Return a 64-bit hash of ``columns`` followed by ``extra_columns``, skipping nulls."""
    return F.xxhash64(*_canonical_columns(df, columns), *extra_columns)


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a non-null SHA-256 hex digest that matches exactly when all ``columns`` match."""
    values = _canonical_columns(df, columns)
    positional_struct = F.struct(
        *[value.alias(str(i)) for i, value in enumerate(values)]
    )
    return F.sha2(F.to_json(positional_struct, _LOSSLESS_JSON), 256)


def text_digest(column: str) -> Column:
    """Hash strings of 64 bytes or more so that comparisons avoid shuffling long values."""
    return F.when(F.octet_length(column) < 64, F.col(column)).otherwise(
        F.sha2(column, 256)
    )


def null_safe_comparison_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Combine ``columns`` into a non-null struct for null-safe equality comparisons."""
    values = _canonical_columns(df, columns)
    return F.struct(*[value.alias(name) for name, value in zip(columns, values)])


def _canonical_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [_canonicalize(F.col(name), df.schema[name].dataType) for name in columns]


def _canonicalize(value: Column, dtype: DataType) -> Column:
    """Recursively convert maps to sorted entry arrays, as Spark cannot hash or compare maps."""
    if "map<" not in dtype.simpleString():
        return value
    if isinstance(dtype, MapType):
        canonical_map = F.transform_values(
            value, lambda _, item: _canonicalize(item, dtype.valueType)
        )
        return F.sort_array(F.map_entries(canonical_map))
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda item: _canonicalize(item, dtype.elementType))
    if isinstance(dtype, StructType):
        fields = [
            _canonicalize(value[f.name], f.dataType).alias(f.name) for f in dtype.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
