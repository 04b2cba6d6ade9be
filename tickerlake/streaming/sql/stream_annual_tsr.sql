WITH endings AS (SELECT ticker, year(trade_date) AS year, max(trade_date) AS ending_date FROM stock_bars GROUP BY ALL)
SELECT ticker, year, ending_date, beginning_price, ending_price, total_dividends, tsr, return_value
FROM {{annual_tsr}} JOIN endings USING (ticker, year)
