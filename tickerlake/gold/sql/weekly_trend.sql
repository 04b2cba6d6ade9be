-- %U counts the Sundays so far. The days before the first one are a week of their own, unless there are none.
SELECT CAST(strftime(trade_date, '%U') AS INTEGER)
           + CAST(dayofweek(date_trunc('year', trade_date)) <> 0 AS INTEGER) AS week_number,
       avg(close_price) AS avg_close, avg(volume) AS avg_volume
FROM {{stock_fact}}
GROUP BY ALL
ORDER BY ALL
