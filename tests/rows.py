"""Helpers for building test input rows and writing them as Parquet tables."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerlake.sources import schemas
from tickerlake.sources.inputs import BRONZE_TABLES, DIVIDEND_REFETCHES, LANDED

NAN, INF = float("nan"), float("inf")
TABLES = {table.name: table for table in (*LANDED, DIVIDEND_REFETCHES, *BRONZE_TABLES)}
HEADER_ROW = "<tr><th>Symbol</th><th>Name</th><th>Sector</th><th>Sub-sector</th></tr>"


def at(timestamp: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def weekdays(start_date: str, count: int) -> list[datetime]:
    return list(pd.bdate_range(start_date, periods=count).to_pydatetime())


def make_bar(
    ticker, day, close, *, open_price=10.0, volume=100, fetched="2026-04-01"
) -> tuple:
    return ticker, at(day), open_price, close, volume, at(fetched)


def make_daily_bars(
    ticker: str, start_date: str, closes: Sequence[float | None]
) -> list[tuple]:
    """Build one bar per closing price on consecutive weekdays."""
    return [
        make_bar(ticker, day, close)
        for day, close in zip(weekdays(start_date, len(closes)), closes, strict=True)
    ]


def make_tables_for_yearly_returns(
    returns: dict[int, dict[str, float | None]],
) -> dict[str, list[tuple]]:
    """Build bars and payments that yield the given total shareholder return per year and ticker (None if unknown)."""
    cases = [
        (ticker, f"{year}-06-01", tsr)
        for year, tsr_by_ticker in returns.items()
        for ticker, tsr in tsr_by_ticker.items()
    ]
    return {
        "stock_bars": [
            make_bar(ticker, day, None if tsr is None else 1.0)
            for ticker, day, tsr in cases
        ],
        "dividend_payments": [(ticker, day, tsr or 0.0) for ticker, day, tsr in cases],
    }


def make_company(
    symbol,
    sector=None,
    industry=None,
    *,
    name=None,
    market_cap=None,
    profit=None,
    listed_in=None,
) -> tuple:
    return symbol, name, sector, industry, market_cap, profit, None, listed_in, None


def make_quote(ticker, close, *, open_price=10.0, volume=100) -> dict:
    return {
        "ticker": ticker,
        "open_price": open_price,
        "close_price": close,
        "volume": volume,
    }


def make_payment(paid_at: str | None, amount: float | None) -> dict:
    return {"paid_at": at(paid_at), "amount": amount}


def make_profile(profile_id: int, symbol: str, fetched: str, **payload) -> tuple:
    return profile_id, symbol, at(fetched), json.dumps(payload)


def make_member_row(*cells: str) -> str:
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def make_members_page(symbols: Iterable[str], extra_rows: str = "") -> str:
    rows = "".join(
        make_member_row(symbol, f"{symbol} Inc.", "Listed sector", "Listed sub-sector")
        for symbol in symbols
    )
    return f'<html><body><table class="wikitable sortable">{HEADER_ROW}{rows}{extra_rows}</table></body></html>'


def write_parquet_file(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write an input table's rows to one Parquet file. Requires an active SparkSession to parse the DDL schema."""
    schema = to_arrow_schema(
        StructType.fromDDL(schemas.to_ddl(TABLES[table_name].schema))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(directory: Path, **rows: Sequence[tuple]) -> str:
    """Write all input tables, leaving each empty unless rows are passed under its name."""
    for name in TABLES | rows:
        write_parquet_file(directory / f"{name}.parquet", name, rows.get(name, []))
    return str(directory)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def approx_rows(*rows: tuple) -> list[tuple]:
    """Wrap floats in the expected rows with `pytest.approx` to tolerate rounding errors."""
    return [
        tuple(
            pytest.approx(value, abs=1e-9) if type(value) is float else value
            for value in row
        )
        for row in rows
    ]
