"""Input table definitions: four landing tables and three bronze tables.

Each table is stored in the input directory as `<name>.parquet`, either a single file or a directory of files. Bronze
tables fall back to the directory name used by the extraction stage, so a bronze root is also a valid input directory.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tickerlake.errors import MissingInputError
from tickerlake.sources import files, schemas

# Maps column names common in market data exports to the lake's canonical names.
EXPORT_COLUMN_MAPPING = {
    "date": "trade_date",
    "open": "open_price",
    "close": "close_price",
    "name": "company_name",
}

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: schemas.Schema
    bronze_folder: str | None = None

    def path(self, spark: SparkSession, data_dir: str) -> str:
        """Resolve the table's path within the input directory."""
        default_path = files.join(data_dir, f"{self.name}.parquet")
        if self.bronze_folder and not files.exists(spark, default_path):
            bronze_path = files.join(data_dir, self.bronze_folder)
            if files.exists(spark, bronze_path):
                return bronze_path
        return default_path

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table with its declared schema, matching column names case-insensitively."""
        path = self.path(spark, data_dir)
        read_schema, columns = self._conformed(spark, path)
        return (
            spark.read.schema(schemas.to_ddl(read_schema))
            .parquet(path)
            .select(*columns)
        )

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream. Its path must exist, but may be an empty directory."""
        path = self.path(spark, data_dir)
        if not files.exists(spark, path):
            raise MissingInputError(f"{data_dir} has no {self.name} table")
        read_schema, columns = self._conformed(spark, path)
        reader = spark.readStream.schema(schemas.to_ddl(read_schema)).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark skips files over a week older than the latest one seen, but late arrivals must be ingested.
        reader = reader.option("maxFileAge", "36500d")
        # The file source accepts a directory or a glob but not a single file, so pass the name as a glob.
        parent, _, name = _GLOB_CHARACTER.sub(r"\\\g<0>", path).rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}").select(*columns)

    def _conformed(
        self, spark: SparkSession, path: str
    ) -> tuple[schemas.Schema, list[Column]]:
        """Return the read schema and the projection that conforms the files to the declared schema.

        Source columns may be missing or use export names such as 'Close'.
        """
        use_declared_schema = (
            path.endswith(".parquet")
            and spark.conf.get("spark.sql.caseSensitive") == "false"
        )
        if use_declared_schema or not files.list_child_names(spark, path):
            return self.schema, list(map(col, self.schema))
        stored_fields = {
            _normalize_column_name(name): (name, data_type)
            for name, data_type in spark.read.parquet(path).dtypes
        }
        read_schema, columns = {}, {}
        for name, declared_type in self.schema.items():
            stored_name, stored_type = stored_fields.get(name, (name, declared_type))
            # DataFrame libraries store integer columns containing nulls as floating point.
            read_schema[stored_name] = (
                stored_type if stored_type in ("float", "double") else declared_type
            )
            columns[name] = col(f"`{stored_name}`").try_cast(declared_type)
        if {"fetched_at", "trade_date"} <= columns.keys():
            columns["fetched_at"] = coalesce(
                columns["fetched_at"], columns["trade_date"]
            )
        return read_schema, [column.alias(name) for name, column in columns.items()]


def _normalize_column_name(stored_name: str) -> str:
    name = stored_name.lower().replace(" ", "_")
    return EXPORT_COLUMN_MAPPING.get(name, name)


LISTING_PAGES = InputTable("listing_pages", schemas.LISTING_PAGES)
PRICE_DOWNLOADS = InputTable("price_downloads", schemas.PRICE_DOWNLOADS)
COMPANY_PROFILES = InputTable("company_profiles", schemas.COMPANY_PROFILES)
DIVIDEND_HISTORIES = InputTable("dividend_histories", schemas.DIVIDEND_HISTORIES)
LANDED = (LISTING_PAGES, PRICE_DOWNLOADS, COMPANY_PROFILES, DIVIDEND_HISTORIES)
# Refetched histories for symbols that already have stored payments. This input is optional and only read by merges.
DIVIDEND_REFETCHES = InputTable("dividend_refetches", schemas.DIVIDEND_HISTORIES)

STOCK_BARS = InputTable("stock_bars", schemas.DELIVERIES, "stock_data")
DIVIDEND_PAYMENTS = InputTable(
    "dividend_payments", schemas.DIVIDEND_PAYMENTS, "dividend_data"
)
COMPANY_FACTS = InputTable("company_facts", schemas.COMPANY_FACTS, "final_company_data")
BRONZE_TABLES = (STOCK_BARS, DIVIDEND_PAYMENTS, COMPANY_FACTS)
