SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS row_count,
       count(*) FILTER (close_price IS NULL OR NOT isfinite(close_price)) AS missing_closes,
       count(*) FILTER (fetched_at::DATE - trade_date::DATE > 35) AS late_rows,
       CAST(max(fetched_at::DATE - trade_date::DATE) AS INTEGER) AS max_delay_days
FROM stock_bars
GROUP BY ALL
