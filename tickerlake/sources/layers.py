"""Bronze and silver table definitions, and the marker file that records whether a layer's stage completed."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import Self

from pyspark.sql import SparkSession

from tickerlake.errors import IncompleteOutputError
from tickerlake.sources import files, inputs, schemas
from tickerlake.sources.tables import (
    BY_SYMBOL,
    BY_YEAR,
    TRADING_YEAR,
    UNPARTITIONED,
    ParquetTable,
    Partitioning,
)
from tickerlake.sources.workspace import new_scratch_path

BAR_KEY = ("ticker", "trade_date")
YEAR_KEY = ("ticker", "year")
FACTS = "Facts"
DIMENSIONS = "Dimensions"
SUPPORT = "Support"
LANDED_PRICES_PARTITIONING = Partitioning(TRADING_YEAR, "ticker")
PRICE_FACT_PARTITIONING = Partitioning(TRADING_YEAR, "ticker", gathered=False)

_FINISHED_PREFIX = "finished:"


def _with_high_compression(table: ParquetTable) -> ParquetTable:
    """Return a copy of the table definition that uses zstd, for tables large enough to benefit."""
    return replace(table, compression="zstd")


class Layer:
    """A root directory written by one pipeline stage."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        self._marker = files.join(self.root, "_STAGE")

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None, source: str) -> Self:
        """Return the output layer for a job reading `source`. `root` defaults to a new shared scratch directory."""
        if root:
            files.require_disjoint_paths(spark, source, root)
        return cls(spark, root or new_scratch_path(spark))

    def table(
        self,
        subdir: str,
        schema: schemas.Schema,
        key: tuple[str, ...] = (),
        partitioning: Partitioning = UNPARTITIONED,
    ) -> ParquetTable:
        return ParquetTable(
            self.spark, files.join(self.root, subdir), schema, key, partitioning
        )

    @contextmanager
    def rebuilding(self, run_key: str = "") -> Iterator[None]:
        """Mark the layer as incomplete while the block rewrites its tables, and as finished only on success."""
        files.write_text(self.spark, self._marker, "running")
        yield
        files.write_text(self.spark, self._marker, _FINISHED_PREFIX + run_key)

    def was_finished_by(self, run_key: str) -> bool:
        return files.read_text(self.spark, self._marker) == _FINISHED_PREFIX + run_key

    def require_settled(self) -> None:
        """Raise if the layer may be partially rewritten. Layers written by other tools have no marker and pass."""
        state = files.read_text(self.spark, self._marker)
        if state is not None and not state.startswith(_FINISHED_PREFIX):
            raise IncompleteOutputError(
                f"the stage that writes {self.root} has not finished"
            )


class BronzeLayer(Layer):
    """The three tables written by the extraction stage, plus its quarantine tables.

    Each bar retains its `download_id` so that the landing stream can continue writing to the same table.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.prices = self.table(
            inputs.STOCK_BARS.bronze_folder,
            schemas.LANDED_BARS,
            BAR_KEY,
            LANDED_PRICES_PARTITIONING,
        )
        self.companies = self.table(
            inputs.COMPANY_FACTS.bronze_folder, schemas.COMPANY_FACTS, ("symbol",)
        )
        self.dividends = self.table(
            inputs.DIVIDEND_PAYMENTS.bronze_folder, schemas.DIVIDEND_PAYMENTS
        )

    def quarantine(self, source: inputs.InputTable) -> ParquetTable:
        """Return the quarantine table for records rejected from a landing table."""
        return self.table(f"quarantine/{source.name}", schemas.REJECTS)


class SilverLayer(Layer):
    """Fact and dimension tables, under the directory names that downstream consumers expect, plus support tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.prices = _with_high_compression(
            self.table(
                f"{FACTS}/stock_data_fact",
                schemas.BARS,
                BAR_KEY,
                PRICE_FACT_PARTITIONING,
            )
        )
        self.dividends = self.table(
            f"{FACTS}/dividend_data_fact", schemas.DIVIDEND_FACT, partitioning=BY_SYMBOL
        )
        self.volatility = self.table(
            f"{FACTS}/annual_volatility_fact",
            schemas.ANNUAL_VOLATILITY,
            YEAR_KEY,
            BY_YEAR,
        )
        self.tsr = self.table(
            f"{FACTS}/annual_tsr_fact", schemas.ANNUAL_TSR, YEAR_KEY, BY_YEAR
        )

        self.sectors = self.table(f"{DIMENSIONS}/Sector_dimension", schemas.SECTORS)
        self.sub_sectors = self.table(
            f"{DIMENSIONS}/Sub_Sector_dimension", schemas.SUB_SECTORS
        )
        self.bridge = self.table(
            f"{DIMENSIONS}/Sector_Sub_Sector_ID_Combination_dimension",
            schemas.SECTOR_BRIDGE,
            (*schemas.SECTOR_BRIDGE,),
        )
        self.companies = self.table(
            f"{DIMENSIONS}/basic_company_data_transformed_dimension",
            schemas.COMPANY_DIMENSION,
            ("symbol",),
        )
        self.calendar = self.table(
            f"{DIMENSIONS}/calendar_dimension", schemas.CALENDAR, ("trade_date",)
        )
        self.tickers = self.table(f"{DIMENSIONS}/ticker_dimension", schemas.TICKERS)
        self.company_history = self.table(
            f"{DIMENSIONS}/company_history_dimension", schemas.COMPANY_HISTORY
        )

        self.yearly_summary = self.table(
            f"{SUPPORT}/yearly_price_summary", schemas.YEARLY_SUMMARY, YEAR_KEY, BY_YEAR
        )
        self.unused_deliveries = _with_high_compression(
            self.table(f"{SUPPORT}/unused_price_rows", schemas.UNUSED_DELIVERIES)
        )
