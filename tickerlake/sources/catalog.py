"""Schemas, views and external tables in the session's catalog."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickerlake.errors import TableOwnershipError
from tickerlake.sources import files
from tickerlake.sources.tables import WRITE_OPTIONS, ParquetTable


def quoted(*name_parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name_parts)


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create the schema if it does not exist."""
    escaped_location = (
        files.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION '{escaped_location}'"
    )


def create_folder_view(name: str, table: ParquetTable) -> None:
    """Create or replace a view that always reads the current files in the table's directory."""
    columns = ", ".join(map(quoted, table.schema))
    quoted_path = quoted(files.qualify_path(table.spark, table.path))
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.{quoted_path}"
    )


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the table's storage location, None if it does not exist, or '' if it is a view."""
    if not spark.catalog.tableExists(name):
        return None
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    return details.get("Location", "") and files.qualify_path(
        spark, details["Location"]
    )


def create_external_table(
    spark: SparkSession, name: str, location: str, schema: StructType | None = None
) -> None:
    """Create or replace an external table over the Parquet files at `location`, without partition discovery."""
    if get_table_location(spark, name) is not None:
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise TableOwnershipError(
                f"{name} is not an external table, and replacing it would lose it for good"
            )
        spark.sql(f"DROP TABLE {name}")
    path = files.qualify_path(spark, location)
    compression = WRITE_OPTIONS["compression"]
    spark.catalog.createTable(
        name,
        path,
        "parquet",
        schema,
        compression=compression,
        recursiveFileLookup="true",
    )
