SELECT ticker, trade_date, close_price,
       CASE WHEN bar_number >= 50 THEN avg(close_price) OVER (bars ROWS 49 PRECEDING) END AS mean_close_50,
       CASE WHEN bar_number >= 200 THEN avg(close_price) OVER (bars ROWS 199 PRECEDING) END AS mean_close_200,
       CASE WHEN bar_number >= 252 THEN max(close_price) OVER (bars ROWS 251 PRECEDING) END AS high_close_252,
       CASE WHEN bar_number >= 22
            THEN stddev_samp(ln(close_price / previous_close)) OVER (bars ROWS 20 PRECEDING) * sqrt(252)
       END AS volatility_21
FROM {{priced_bars}}
WINDOW bars AS (PARTITION BY ticker ORDER BY trade_date)
