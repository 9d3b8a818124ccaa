"""Publish tables to the Spark catalog with table and column comments."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class Descriptions:
    """Catalog comments for a table and its columns."""

    table: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)


def read_descriptions(spark: SparkSession, table_name: str) -> Descriptions:
    """Read the table and column comments of a catalog table."""
    comments = {
        column.name: column.metadata.get("comment")
        for column in spark.table(table_name).schema
    }
    non_empty_comments = {
        column: comment for column, comment in comments.items() if comment
    }
    return Descriptions(
        spark.catalog.getTable(table_name).description or None, non_empty_comments
    )


def publish_table(
    df: DataFrame,
    table_name: str,
    location: str,
    descriptions: Descriptions | None = None,
) -> None:
    """Create or replace the external catalog table ``table_name`` with the contents of ``df``.

    Each build is written to a new folder under ``location``, and the catalog is updated only after
    the write completes. Existing comments are preserved if ``descriptions`` is omitted. The table
    is dropped and recreated only when its schema changes.
    """
    spark = df.sparkSession
    table_exists = spark.catalog.tableExists(table_name)
    if table_exists and spark.catalog.getTable(table_name).tableType != "EXTERNAL":
        raise ValueError(
            f"{table_name} is not an external table; replacing it could delete its data"
        )
    existing_descriptions = (
        read_descriptions(spark, table_name) if table_exists else Descriptions()
    )
    new_descriptions = descriptions or existing_descriptions

    build_path = f"{location.rstrip('/')}/build-{uuid4().hex}"
    df.write.parquet(build_path)

    if table_exists and spark.table(table_name).dtypes == df.dtypes:
        sql_args = {"name": table_name, "folder": build_path}
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", sql_args)
        if new_descriptions != existing_descriptions:
            _write_descriptions(spark, table_name, new_descriptions)
        return
    if table_exists:
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})
    schema = StructType(
        [_with_column_comment(column, new_descriptions) for column in df.schema]
    )
    spark.catalog.createTable(
        table_name, build_path, "parquet", schema, new_descriptions.table
    )


def _write_descriptions(
    spark: SparkSession, table_name: str, descriptions: Descriptions
) -> None:
    def to_sql_literal(text: str | None) -> str:
        return "'" + (text or "").replace("\\", "\\\\").replace("'", "\\'") + "'"

    sql_args = {"name": table_name}
    spark.sql(
        f"COMMENT ON TABLE IDENTIFIER(:name) IS {to_sql_literal(descriptions.table)}",
        sql_args,
    )
    for column in spark.table(table_name).columns:
        alter_clause = f"ALTER COLUMN `{column}` COMMENT {to_sql_literal(descriptions.columns.get(column))}"
        spark.sql(f"ALTER TABLE IDENTIFIER(:name) {alter_clause}", sql_args)


def _with_column_comment(
    column: StructField, descriptions: Descriptions
) -> StructField:
    comment = descriptions.columns.get(column.name)
    return StructField(
        column.name, column.dataType, metadata={"comment": comment} if comment else {}
    )
