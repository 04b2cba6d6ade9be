WITH daily AS (FROM {{daily_log_returns}} JOIN {{calendar_dimension}} USING (trade_date)), seasons AS (
    SELECT 'weekday' AS calendar_part, weekday AS part_number, log_return FROM daily
    UNION ALL SELECT 'month', month, log_return FROM daily
    UNION ALL SELECT 'quarter', quarter, log_return FROM daily
)
SELECT calendar_part, part_number, count(*) AS return_count, avg(log_return) AS mean_return,
       avg(abs(log_return)) AS mean_move, avg((log_return > 0)::INTEGER) AS rising_share
FROM seasons
GROUP BY ALL
