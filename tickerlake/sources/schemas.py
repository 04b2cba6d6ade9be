"""Declared schemas for all input and output tables, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


# Landing.
LISTING_PAGES = {
    "page_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "html": "string",
}
PRICE_DOWNLOADS = {
    "download_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "trade_date": "timestamp_ntz",
    "quotes": "array<struct<ticker:string,open_price:double,high_price:double,low_price:double,"
    "close_price:double,volume:bigint>>",
}
COMPANY_PROFILES = {
    "profile_id": "bigint",
    "symbol": "string",
    "fetched_at": "timestamp_ntz",
    "info": "string",
}
DIVIDEND_HISTORIES = {
    "history_id": "bigint",
    "symbol": "string",
    "fetched_at": "timestamp_ntz",
    "payments": "array<struct<paid_at:timestamp_ntz,amount:double>>",
}

# Bronze.
BARS = {
    "ticker": "string",
    "trade_date": "timestamp_ntz",
    "open_price": "double",
    "close_price": "double",
    "volume": "bigint",
}
DELIVERIES = {**BARS, "fetched_at": "timestamp_ntz"}
LANDED_BARS = {**DELIVERIES, "download_id": "bigint"}
DIVIDEND_PAYMENTS = {
    "symbol": "string",
    "dividend_date": "string",
    "dividend_amount": "double",
}
COMPANIES = {
    "symbol": "string",
    "company_name": "string",
    "sector": "string",
    "industry": "string",
    "market_cap": "bigint",
    "profit": "double",
}
COMPANY_FACTS = {
    **COMPANIES,
    "entities": "string",
    "gics_sector": "string",
    "gics_industry": "string",
}
REJECTS = {
    "source_table": "string",
    "source_id": "bigint",
    "reason": "string",
    "position": "int",
    "content": "string",
}

# Silver facts.
DIVIDEND_FACT = {
    "symbol": "string",
    "dividend_date": "date",
    "dividend_amount": "double",
}
ANNUAL_VOLATILITY = {"ticker": "string", "year": "int", "annual_volatility": "double"}
PRICE_ENDPOINTS = {
    "ticker": "string",
    "year": "int",
    "beginning_price": "double",
    "ending_price": "double",
}
ANNUAL_TSR = {
    **PRICE_ENDPOINTS,
    "total_dividends": "double",
    "tsr": "double",
    "return_value": "double",
}
YEARLY_SUMMARY = {**PRICE_ENDPOINTS, "return_count": "bigint", "volatility": "double"}
UNUSED_DELIVERIES = {**DELIVERIES, "row_count": "bigint"}

# Silver dimensions.
SECTORS = {"sector_id": "int", "sector": "string"}
SUB_SECTORS = {"sub_sector_id": "int", "sub_sector": "string"}
SECTOR_BRIDGE = {"sector_id": "int", "sub_sector_id": "int"}
COMPANY_DIMENSION = {
    "symbol": "string",
    "company_name": "string",
    "sector_id": "int",
    "sub_sector_id": "int",
    "market_cap": "bigint",
    "profit": "double",
}
CALENDAR = {
    "trade_date": "timestamp_ntz",
    "formatted_date": "string",
    "year": "int",
    "month": "int",
    "day": "int",
    "quarter": "int",
    "weekday": "int",
    "week_number": "int",
    "is_weekend": "string",
    "day_of_year": "int",
}
TICKERS = {
    "ticker_id": "bigint",
    "symbol": "string",
    "company_name": "string",
    "first_date": "timestamp_ntz",
    "last_date": "timestamp_ntz",
}
COMPANY_HISTORY = {
    "symbol": "string",
    "version_number": "int",
    "company_name": "string",
    "sector": "string",
    "industry": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}
