SELECT url, trade_date, member_count, count(*) AS priced_count, avg(close_price / previous_close - 1) AS mean_gain
FROM {{index_snapshot_members}} JOIN {{priced_bars}} ON ticker = symbol
WHERE previous_close IS NOT NULL AND fetched_at < trade_date AND coalesce(next_fetched_at >= trade_date, true)
GROUP BY ALL
