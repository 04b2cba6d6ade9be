"""Extract index members from the HTML of listing pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    posexplode,
    replace,
    size,
    transform,
    when,
)

from tickerlake.bronze import rejects
from tickerlake.functions import markup
from tickerlake.functions.columns import evaluate_once
from tickerlake.operators.latest import latest_per_key
from tickerlake.sources.inputs import LISTING_PAGES

# The CSS class of the members table, and the column names for the first four cells of a member row.
MEMBERS_TABLE_CLASS = "wikitable"
MEMBER_CELLS = ("symbol", "entities", "gics_sector", "gics_industry")


def extract_members_table() -> Column:
    return markup.extract_first_table("html", MEMBERS_TABLE_CLASS)


def quoted_symbol(listed_symbol: Column) -> Column:
    """Convert the share class separator from the dot used by listing pages to the dash used by price feeds."""
    return replace(listed_symbol, lit("."), lit("-"))


def _extract_cells_by_row() -> Column:
    return transform(
        markup.extract_table_rows(extract_members_table()), markup.row_cells
    )


def _is_member_row(cells: Column, position: Column) -> Column:
    return (position > 0) & (size(cells) >= len(MEMBER_CELLS))


def extract_member_rows(pages: DataFrame) -> DataFrame:
    """Extract each page's member rows with its ID and fetch time, skipping the header and rows with too few cells."""
    rows = pages.select(
        "page_id",
        "fetched_at",
        posexplode(_extract_cells_by_row()).alias("row_position", "cells"),
    )
    cell_texts = markup.extract_cell_texts(F.slice("cells", 1, len(MEMBER_CELLS)))
    return (
        rows.filter(_is_member_row(col("cells"), col("row_position")))
        .withColumn("cells", cell_texts)
        .withColumns(
            {name: col("cells")[index] for index, name in enumerate(MEMBER_CELLS)}
        )
        .withColumn("symbol", quoted_symbol(col("symbol")))
        .drop("cells")
    )


def build_snapshots(pages: DataFrame) -> DataFrame:
    """Build a snapshot of distinct `members` per index and fetch time, ignoring failed fetches and empty pages.

    Members are stored in a single array, whose size is bounded by the source page.
    """
    symbol_cells = transform(
        F.filter(_extract_cells_by_row(), _is_member_row), lambda cells: cells[0]
    )
    members = array_distinct(
        transform(markup.extract_cell_texts(col("cells")), quoted_symbol)
    )
    # Drop empty pages by exploding a zero- or one-element array. A DataFrame filter would parse every page twice.
    non_empty_members = explode(
        F.filter(array(members), lambda symbols: size(symbols) > 0)
    )
    snapshots = pages.withColumn("cells", symbol_cells).select(
        "url", "fetched_at", "page_id", non_empty_members.alias("members")
    )
    return latest_per_key(snapshots, ["url", "fetched_at"], ["page_id"]).drop("page_id")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_snapshots(LISTING_PAGES.read(spark, data_dir))


def get_latest_listings(pages: DataFrame) -> DataFrame:
    """Return each symbol's name, sector and sub-sector from the latest page that lists it, across all indexes."""
    latest_listings = latest_per_key(
        extract_member_rows(pages),
        ["symbol"],
        ["fetched_at", "page_id", "row_position"],
    )
    return latest_listings.select(*MEMBER_CELLS)


def unusable_pages(pages: DataFrame) -> DataFrame:
    """Build quarantine rows for pages without a members table and member rows with too few cells."""

    def build_rejections(table: Column) -> Column:
        short_rows = rejects.reject_elements(
            markup.extract_table_rows(table),
            "short_row",
            lambda row, position: (position > 0)
            & ~_is_member_row(markup.row_cells(row), position),
            lambda row: row,
        )
        return when(
            table.isNull(), rejects.reject_row("no_table", col("html"))
        ).otherwise(short_rows)

    return rejects.build_quarantine_rows(
        pages, LISTING_PAGES, evaluate_once(extract_members_table(), build_rejections)
    )
