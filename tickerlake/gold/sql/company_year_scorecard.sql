WITH years AS (
    SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year,
           count(close_price) AS trading_days, sum(volume * close_price) AS traded_value
    FROM {{stock_fact}}
    GROUP BY ALL
)
SELECT ticker, year, company_name, sector, industry AS sub_sector, market_cap, trading_days, traded_value,
       total_dividends, tsr, return_value, annual_volatility
FROM years
LEFT JOIN {{annual_tsr}} USING (ticker, year)
LEFT JOIN {{annual_volatility}} USING (ticker, year)
LEFT JOIN company_facts ON symbol = ticker
