"""Helpers that load small datasets into pandas, for tests that recompute a query locally."""

import pandas as pd

from tests.comparison import run_reference_sql


def run_sql_as_pandas(statement_name: str, data_dir: str) -> pd.DataFrame:
    return run_reference_sql(statement_name, data_dir).to_pandas(date_as_object=False)


def read_input_table(table_name: str, data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def with_sector(df: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    """Add a `sector` column looked up by ticker, using '?' for unknown sectors."""
    sectors = read_input_table("company_facts", data_dir).set_index("symbol")["sector"]
    return df.assign(sector=df["ticker"].map(sectors).fillna("?"))


def build_return_matrix(data_dir: str) -> pd.DataFrame:
    """Pivot returns to dates by tickers. Keep tickers with at least 120 returns, not all zero, and fill gaps with 0."""
    wide_df = run_sql_as_pandas("daily_log_returns", data_dir).pivot(
        index="trade_date", columns="ticker", values="log_return"
    )
    return wide_df.loc[:, (wide_df.count() >= 120) & wide_df.fillna(0).any()].fillna(0)
