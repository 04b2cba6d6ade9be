SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year,
       first(close_price ORDER BY trade_date) AS beginning_price, last(close_price ORDER BY trade_date) AS ending_price
FROM {{stock_fact}}
GROUP BY ALL
