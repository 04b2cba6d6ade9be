SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS return_count,
       stddev_samp(log_return) AS volatility, stddev_samp(log_return) * sqrt(252) AS annual_volatility
FROM {{daily_log_returns}}
GROUP BY ALL
