-- The extracted tables take the names of the stored ones, which they replace in the embedded statement.
WITH stock_bars AS (
    SELECT *, trade_date AS fetched_at FROM {{price_landing}}
), dividend_payments AS {{dividend_landing}}, company_facts AS {{company_gap_fill}}
SELECT ticker, year, total_dividends, tsr, return_value, annual_volatility,
       company_name, sector, sub_sector, traded_value
FROM {{company_year_scorecard}}
WHERE total_dividends IS NOT NULL
