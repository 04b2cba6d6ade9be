WITH months AS {{monthly_bars}}, entrants AS (
    SELECT m0.ticker, m0.month_start, m2.close_price / m13.close_price - 1 AS momentum, m0.monthly_return AS gain
    FROM months AS m0
    JOIN months AS m2 ON m2.ticker = m0.ticker AND m2.month_start = m0.month_start - INTERVAL 2 MONTH
    JOIN months AS m13 ON m13.ticker = m0.ticker AND m13.month_start = m0.month_start - INTERVAL 13 MONTH
    WHERE m0.monthly_return IS NOT NULL
), ranked AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY month_start ORDER BY momentum, ticker) - 1)
              // count(*) OVER (PARTITION BY month_start) + 1 AS decile
    FROM entrants
)
SELECT month_start, decile::INTEGER AS decile, count(*) AS ticker_count,
       avg(momentum) AS mean_momentum, avg(gain) AS mean_gain
FROM ranked
GROUP BY ALL
