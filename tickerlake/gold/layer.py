"""Gold table definitions, publishing and catalog registration."""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerlake.errors import (
    TableOwnershipError,
    IncompleteOutputError,
    TableExistsError,
)
from tickerlake.gold.metrics import with_daily_metrics
from tickerlake.sources import catalog, files
from tickerlake.sources.layers import PRICE_FACT_PARTITIONING, Layer, SilverLayer
from tickerlake.sources.tables import UNPARTITIONED, ParquetTable, Partitioning
from tickerlake.sources.workspace import is_scratch_path

GOLD_SCHEMA = "gold"

_SOURCES = "_SOURCES"


@dataclass(frozen=True)
class GoldTable:
    name: str
    folder: str
    partitioning: Partitioning = UNPARTITIONED


@dataclass(frozen=True)
class Publication:
    """A view over a silver table, and the gold table materialised from that view."""

    view: str
    table: GoldTable
    source: Callable[[SilverLayer], ParquetTable]
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df


# Gold table names and their folders under the gold root.
PRICES = GoldTable("stock_data_transf", "stockdata_trans", PRICE_FACT_PARTITIONING)
TSR = GoldTable("TSR_annual", "TSR_annual")
VOLATILITY = GoldTable("volatility_annual", "volatility_annual")
DIVIDENDS = GoldTable("dividend_data", "dividend")
COMPANIES = GoldTable("company_data", "company_data")
CALENDAR = GoldTable("calendar_data", "calendar")
SECTORS = GoldTable("sector_data", "sector")
BRIDGE = GoldTable("sector_subsector_comb_data", "sector_subsector_comb")
SUB_SECTORS = GoldTable("Sub_Sector_data", "Sub_Sector")
SCORECARD = GoldTable("company_year_scorecard", "company_year_scorecard")

PUBLICATIONS = (
    Publication("stock_data", PRICES, lambda silver: silver.prices, with_daily_metrics),
    Publication("TSR", TSR, lambda silver: silver.tsr),
    Publication("volatility", VOLATILITY, lambda silver: silver.volatility),
    Publication("dividend", DIVIDENDS, lambda silver: silver.dividends),
    Publication("company", COMPANIES, lambda silver: silver.companies),
    Publication("calendar", CALENDAR, lambda silver: silver.calendar),
    Publication("sector", SECTORS, lambda silver: silver.sectors),
    Publication("sector_subsector_comb", BRIDGE, lambda silver: silver.bridge),
    Publication("Sub_Sector", SUB_SECTORS, lambda silver: silver.sub_sectors),
)


class GoldLayer(Layer):
    """External tables in one catalog schema, with their files under one root."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str = GOLD_SCHEMA
    ) -> None:
        super().__init__(spark, root)
        self.schema = schema

    def full_name(self, name: str) -> str:
        return catalog.quoted(self.schema, name)

    def location(self, table: GoldTable) -> str:
        return files.join(self.root, table.folder)

    def read(self, table: GoldTable) -> DataFrame:
        return self.spark.table(self.full_name(table.name))

    def calendar(self) -> DataFrame:
        """Return the published calendar sorted by date."""
        return self.read(CALENDAR).orderBy("trade_date")

    def require_own_name(self, table: GoldTable) -> None:
        """Raise if the table name is registered in the catalog at a location other than this lake's."""
        catalog_location = catalog.get_table_location(
            self.spark, self.full_name(table.name)
        )
        if catalog_location not in (
            None,
            files.qualify_path(self.spark, self.location(table)),
        ):
            raise TableOwnershipError(
                f"{self.schema}.{table.name} lies in '{catalog_location}', not in {self.root}; use another schema"
            )

    def require_free_name(self, table: GoldTable) -> None:
        """Like `require_own_name`, but a scratch run may reuse another scratch table's name. The old files are kept."""
        catalog_location = catalog.get_table_location(
            self.spark, self.full_name(table.name)
        )
        if catalog_location is not None and not (
            is_scratch_path(catalog_location) and is_scratch_path(self.root)
        ):
            self.require_own_name(table)

    def require_unpublished(self, table: GoldTable) -> None:
        """Raise if the table name is taken or its location already contains files."""
        self.require_free_name(table)
        if files.list_child_names(self.spark, self.location(table)):
            raise TableExistsError(
                f"{self.schema}.{table.name} already exists; ask for it to be replaced"
            )

    def require_published(self) -> None:
        if not files.exists(self.spark, files.join(self.root, _SOURCES)):
            raise IncompleteOutputError(f"nothing has been published in {self.root}")

    def create_schema(self) -> None:
        catalog.create_schema(self.spark, self.schema, files.join(self.root, "managed"))

    def publish(
        self,
        table: GoldTable,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        buckets: int | None = None,
    ) -> DataFrame:
        """Overwrite the external table, or only the given partitions, and read it back from the catalog."""
        parquet_table = self.table(
            table.folder, dict(df.dtypes), partitioning=table.partitioning
        )
        if partitions is None:
            if self.source_versions(table):
                self.record_source_versions(table, {})
            parquet_table.overwrite(df, buckets)
        elif partitions:
            parquet_table.overwrite_partitions(partitions, df)
        catalog.create_external_table(
            self.spark, self.full_name(table.name), parquet_table.path, df.schema
        )
        return self.read(table)

    def extend(
        self, table: GoldTable, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Append to the partitions, clearing their source versions first so a rerun after a failure overwrites them."""
        self.record_source_versions(
            table,
            self.source_versions(table) | {partition: [] for partition in partitions},
        )
        self.table(
            table.folder, dict(df.dtypes), partitioning=table.partitioning
        ).append(df, gather=False)

    def source_versions(self, table: GoldTable) -> dict[str, list[str]]:
        """Return the silver partition versions the table was last loaded from, or an empty dict if unknown."""
        return json.loads(
            files.read_text(self.spark, files.join(self.root, _SOURCES, table.folder))
            or "{}"
        )

    def record_source_versions(
        self, table: GoldTable, versions: dict[str, list[str]]
    ) -> None:
        files.write_text(
            self.spark,
            files.join(self.root, _SOURCES, table.folder),
            json.dumps(versions),
        )

    def attach(self) -> None:
        """Register already published tables in a session that has no persistent catalog."""
        self.require_settled()
        tables = [publication.table for publication in PUBLICATIONS]
        for table in tables:
            self.require_own_name(table)
        self.create_schema()
        for table in tables:
            if not self.spark.catalog.tableExists(self.full_name(table.name)):
                catalog.create_external_table(
                    self.spark, self.full_name(table.name), self.location(table)
                )
