"""The five standard gold-layer reports, each defined as a DataFrame and a sort order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    avg,
    col,
    count,
    desc_nulls_last,
    lag,
    lit,
    row_number,
    try_divide,
)

from tickerlake.functions.dates import us_week_number
from tickerlake.gold import layer
from tickerlake.settings import TOP_N
from tickerlake.sources.layers import YEAR_KEY


@dataclass(frozen=True)
class Report:
    rows: DataFrame
    order: Sequence[Column | str]

    def first(self, n: int) -> "Report":
        """Limit the report to its top `n` rows. Spark keeps `n` rows per task and avoids a full sort."""
        return Report(self.sorted().limit(n), self.order)

    def sorted(self) -> DataFrame:
        return self.rows.orderBy(*self.order)

    def numbered(self) -> DataFrame:
        """Add the row number as `place`.

        A report has one row per week, sector or top-N entry, so an unpartitioned window is safe.
        """
        return self.rows.withColumn(
            "place", row_number().over(Window.orderBy(*self.order))
        )


def weekly_trend(bars: DataFrame) -> Report:
    """Compute the average close and volume per US week number across all tickers and years."""
    by_week = bars.groupBy(us_week_number("trade_date").alias("week_number"))
    averages = by_week.agg(
        avg("close_price").alias("avg_close"), avg("volume").alias("avg_volume")
    )
    return Report(averages, ["week_number"])


def best_tsr(annual_tsr: DataFrame, top_n: int = TOP_N) -> Report:
    """Return the ticker-years with the highest TSR. A ticker can appear for multiple years."""
    return Report(
        annual_tsr.select(*YEAR_KEY, "tsr"), [desc_nulls_last("tsr"), *YEAR_KEY]
    ).first(top_n)


def worst_tsr(annual_tsr: DataFrame, top_n: int = TOP_N) -> Report:
    """Return the ticker-years with the lowest TSR. Nulls sort first to surface bad price data."""
    return Report(
        annual_tsr.select(*YEAR_KEY, "tsr"), [asc_nulls_first("tsr"), *YEAR_KEY]
    ).first(top_n)


def best_tsr_change(annual_tsr: DataFrame, top_n: int = TOP_N) -> Report:
    """Return the largest TSR increases over a ticker's previous year in the fact table, which may have gaps."""
    previous_tsr = (
        lag("tsr")
        .over(Window.partitionBy("ticker").orderBy("year"))
        .alias("previous_tsr")
    )
    changes = (
        annual_tsr.select(*YEAR_KEY, "tsr", previous_tsr)
        .dropna(subset="previous_tsr")
        .withColumn("tsr_change", col("tsr") - col("previous_tsr"))
    )
    # TSR has 3 decimal places, so round to keep floating-point noise from breaking ties.
    return Report(
        changes, [F.round("tsr_change", 3).desc_nulls_last(), *YEAR_KEY]
    ).first(top_n)


def sector_dividend_share(dividends: DataFrame, companies: DataFrame) -> Report:
    """Compute each sector's average dividend and percentage of the total paid. Unmatched symbols get a null sector."""
    per_symbol = dividends.groupBy("symbol").agg(
        F.sum("dividend_amount").alias("paid"),
        count("dividend_amount").alias("payments"),
    )
    by_sector = per_symbol.join(
        companies.select("symbol", "sector"), "symbol", "left"
    ).groupBy("sector")
    total_paid = dividends.select(F.sum("dividend_amount")).scalar()
    sector_shares = by_sector.agg(
        F.sum("paid").alias("paid"), F.sum("payments").alias("payments")
    ).select(
        "sector",
        try_divide("paid", "payments").alias("average_dividend_payment"),
        F.round(try_divide(100 * col("paid"), total_paid), 2).alias(
            "dividend_percentage_of_total"
        ),
    )
    return Report(
        sector_shares,
        [desc_nulls_last("average_dividend_payment"), asc_nulls_last("sector")],
    )


def _build_dividend_share_from_gold(gold: layer.GoldLayer) -> Report:
    companies = gold.read(layer.COMPANIES).join(
        gold.read(layer.SECTORS), "sector_id", "left"
    )
    return sector_dividend_share(gold.read(layer.DIVIDENDS), companies)


@dataclass(frozen=True)
class ReportDefinition:
    """A function that builds a report from the gold tables, and its label and metric columns in the combined report."""

    answer: Callable[[layer.GoldLayer], Report]
    columns: tuple[str, ...]


REPORT_DEFINITIONS = {
    "weekly_trend": ReportDefinition(
        lambda gold: weekly_trend(gold.read(layer.PRICES)),
        ("week_number", "avg_close", "avg_volume"),
    ),
    "best_tsr": ReportDefinition(
        lambda gold: best_tsr(gold.read(layer.TSR)), ("ticker", "tsr")
    ),
    "worst_tsr": ReportDefinition(
        lambda gold: worst_tsr(gold.read(layer.TSR)), ("ticker", "tsr")
    ),
    "best_tsr_change": ReportDefinition(
        lambda gold: best_tsr_change(gold.read(layer.TSR)),
        ("ticker", "tsr_change", "previous_tsr"),
    ),
    "sector_dividend_share": ReportDefinition(
        _build_dividend_share_from_gold,
        ("sector", "average_dividend_payment", "dividend_percentage_of_total"),
    ),
}


def answer(gold: layer.GoldLayer, report_name: str) -> DataFrame:
    """Build and sort one report from `REPORT_DEFINITIONS`, reading only the gold tables it needs."""
    return REPORT_DEFINITIONS[report_name].answer(gold).sorted()


def build_combined_report(gold: layer.GoldLayer) -> DataFrame:
    """Build all five reports from the gold tables and union them into rows with a label and up to two metrics."""
    sections = (
        _build_report_section(name, definition.answer(gold), *definition.columns)
        for name, definition in REPORT_DEFINITIONS.items()
    )
    return reduce(DataFrame.unionByName, sections)


def _build_report_section(
    name: str,
    report: Report,
    label_col: str,
    first_metric: str,
    second_metric: str | None = None,
) -> DataFrame:
    return report.numbered().select(
        lit(name).alias("report"),
        "place",
        col(label_col).cast("string").alias("label"),
        (col("year") if "year" in report.rows.columns else lit(None))
        .cast("int")
        .alias("year"),
        col(first_metric).alias("first_figure"),
        (col(second_metric) if second_metric else lit(None))
        .cast("double")
        .alias("second_figure"),
    )
