WITH fetches AS (
    SELECT DISTINCT ticker, trade_date, fetched_at, CASE WHEN isfinite(open_price) THEN open_price END AS new_open,
           CASE WHEN isfinite(close_price) THEN close_price END AS new_close, volume AS new_volume
    FROM stock_bars
)
SELECT ticker, trade_date, fetched_at, lag(fetched_at) OVER bar AS previous_fetched_at,
       lag(new_open) OVER bar AS old_open, new_open, lag(new_close) OVER bar AS old_close, new_close,
       lag(new_volume) OVER bar AS old_volume, new_volume
FROM fetches
WINDOW bar AS (PARTITION BY ticker, trade_date ORDER BY fetched_at)
QUALIFY previous_fetched_at IS NOT NULL
    AND (old_open, old_close, old_volume) IS DISTINCT FROM (new_open, new_close, new_volume)
