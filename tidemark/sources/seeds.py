"""Load seeds (manually maintained CSV files) as typed lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tidemark.sources.target import Target, Write

_CORRUPT_RECORD_COLUMN = "_unparsed"
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}

# Validate formats strictly: Spark's parsers would read "41,5" as 415 and "2024-3" as a date.
_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single text file into ``line_no`` (ascending) and ``line_text`` columns."""
    line_no = F.monotonically_increasing_id() + 1
    return spark.read.text(path).select(
        line_no.alias("line_no"), F.col("value").alias("line_text")
    )


def parse_seed(lines_df: DataFrame, schema_ddl: str) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines and return the typed rows and the rejected lines.

    The first line is the header, empty lines are skipped and empty fields become null. A line is
    rejected, with a ``reason``, if its field count is wrong or a value is invalid for its type.
    """
    schema = StructType.fromDDL(schema_ddl)
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*schema.names, _CORRUPT_RECORD_COLUMN]
        ]
    )
    header_line_no = lines_df.agg(F.min("line_no")).scalar()
    data_lines_df = lines_df.filter(
        (F.col("line_no") > header_line_no) & (F.col("line_text") != "")
    )
    parsed_df = data_lines_df.withColumn(
        "fields", F.from_csv("line_text", string_schema.toDDL(), _CSV_OPTIONS)
    )

    reason = F.when(
        F.col("fields")[_CORRUPT_RECORD_COLUMN].isNotNull(), "wrong number of fields"
    )
    typed_columns = []
    for field in schema:
        raw_value = F.nullif(F.col("fields")[field.name], F.lit(""))
        typed_value = _try_cast_field(raw_value, field.dataType)
        reason = reason.when(
            raw_value.isNotNull() & typed_value.isNull(), f"malformed {field.name}"
        )
        typed_columns.append(typed_value.alias(field.name))
    valid_df = parsed_df.filter(reason.isNull()).select(*typed_columns)
    rejected_df = parsed_df.filter(reason.isNotNull()).select(
        *lines_df.columns, reason.alias("reason")
    )
    return valid_df, rejected_df


def load_seed(lines_df: DataFrame, path: str, schema_ddl: str) -> Target:
    """Overwrite the lookup table at ``path``; write rejected lines to its ``quarantine`` table."""
    valid_df, rejected_df = parse_seed(lines_df, schema_ddl)
    target = Target(lines_df.sparkSession, path)
    target.commit(rows=Write(valid_df), quarantine=Write(rejected_df))
    return target


def _try_cast_field(raw_value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, NumericType):
        raw_value = F.when(raw_value.rlike(_NUMBER_PATTERN), raw_value)
    elif isinstance(dtype, DateType):
        raw_value = F.when(raw_value.rlike(_DATE_PATTERN), raw_value)
    return raw_value.try_cast(dtype)
