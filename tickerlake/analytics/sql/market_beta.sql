WITH daily AS {{daily_log_returns}}, paired AS (
    SELECT daily.ticker, year(trade_date)::INTEGER AS year, daily.log_return AS y, market.log_return AS x
    FROM daily JOIN daily AS market USING (trade_date)
    WHERE market.ticker = 'MKTIDX'
)
SELECT ticker, year, count(*) AS pair_count,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) * 252 END AS alpha,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM paired
GROUP BY ALL
HAVING count(*) >= 20
