WITH members AS (FROM {{index_snapshot_members}} WHERE next_fetched_at IS NULL), daily AS {{daily_log_returns}},
pairs AS (
    SELECT DISTINCT a.symbol AS ticker_a, b.symbol AS ticker_b
    FROM members AS a JOIN members AS b ON a.url = b.url AND a.symbol < b.symbol
)
SELECT ticker_a, ticker_b, count(*) AS common_days,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM pairs
JOIN daily AS a ON a.ticker = ticker_a
JOIN daily AS b ON b.ticker = ticker_b AND b.trade_date = a.trade_date
GROUP BY ALL
HAVING count(*) >= 60
