"""External catalog tables over lake folders. Dropping an external table leaves its files intact."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from epilake import filesystem


def create_database(spark: SparkSession, name: str, zone: str) -> None:
    """Create the database if it does not exist, with its own location under `zone`."""
    location = _quote_sql_literal(
        filesystem.qualify_path(spark, f"{zone}/_databases/{name}")
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {location}",
        {"name": name},
    )


def list_databases(spark: SparkSession) -> list[str]:
    return [row[0] for row in spark.sql("SHOW DATABASES").collect()]


def declare_table(
    spark: SparkSession,
    table: str,
    path: str,
    file_format: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
    *,
    replace: bool = False,
) -> None:
    """Register `table` as an external table at `path`.

    If the table exists with the same format and schema, its location is updated atomically, so it stays available
    to readers. It is dropped and recreated only if the format or schema has changed or `replace` is set.
    """
    location = filesystem.qualify_path(spark, path)
    if spark.catalog.tableExists(table):
        metadata = json.loads(
            spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": table}
            ).first()[0]
        )
        if metadata["type"] != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table; dropping it would delete its data"
            )
        if (
            not replace
            and metadata["provider"] == file_format
            and _matches_schema(spark, table, schema)
        ):
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {_quote_sql_literal(location)}",
                {"name": table},
            )
            return
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table})
    spark.catalog.createTable(table, location, file_format, schema, **(options or {}))


def _matches_schema(spark: SparkSession, table: str, schema: StructType) -> bool:
    table_columns = spark.sql("DESCRIBE IDENTIFIER(:name)", {"name": table}).collect()
    return [row[:2] for row in table_columns] == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]


def _quote_sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
