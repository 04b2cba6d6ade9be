-- Both facts computed in full on the merged bars, which take the name of the stored ones.
WITH merged AS {{price_upsert}}
FROM (
    WITH stock_bars AS (SELECT *, trade_date AS fetched_at FROM merged)
    SELECT ticker, year, beginning_price, ending_price, tsr, return_value, annual_volatility
    FROM {{annual_tsr}} FULL JOIN {{annual_volatility}} USING (ticker, year)
)
