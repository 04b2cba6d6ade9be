-- Everything computed in full on the merged tables, which take the names of the stored ones.
WITH merged_bars AS {{price_upsert}}, merged_payments AS {{dividend_upsert}}, profiles AS (
    SELECT symbol AS ticker, keyed.company_name, sector_id, sector, sub_sector_id, industry AS sub_sector
    FROM {{company_dimension_refresh}} AS keyed JOIN {{company_upsert}} USING (symbol)
), figures AS (
    WITH stock_bars AS (SELECT *, trade_date AS fetched_at FROM merged_bars), dividend_payments AS (
        SELECT symbol, dividend_date::VARCHAR AS dividend_date, dividend_amount FROM merged_payments
    ), traded AS (
        SELECT ticker, year(trade_date)::INTEGER AS year, count(*) AS bar_count,
               sum(volume * close_price) AS traded_value
        FROM merged_bars GROUP BY ALL
    )
    SELECT traded.*, total_dividends, tsr, return_value, annual_volatility
    FROM traded LEFT JOIN {{annual_tsr}} USING (ticker, year) LEFT JOIN {{annual_volatility}} USING (ticker, year)
)
FROM figures LEFT JOIN profiles USING (ticker)
