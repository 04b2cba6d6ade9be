SELECT ticker, trade_date, count(*) AS quote_count, count(*) - count(close_price) AS missing_closes,
       min(close_price) AS lowest_close, max(close_price) AS highest_close, max(fetched_at) AS last_fetched_at
FROM {{all_quotes}}
GROUP BY ALL
HAVING count(DISTINCT close_price) + sign(missing_closes) > 1
