WITH ranked AS (
    SELECT ticker, year,
           (5 * (row_number() OVER (PARTITION BY year ORDER BY tsr, ticker) - 1) // count(*) OVER (PARTITION BY year)
            + 1)::INTEGER AS quintile
    FROM {{annual_tsr}} WHERE tsr IS NOT NULL
)
SELECT later.year, earlier.quintile AS from_quintile, later.quintile AS to_quintile, count(*) AS ticker_count,
       count(*) / sum(count(*)) OVER (PARTITION BY later.year, earlier.quintile) AS share
FROM ranked AS later JOIN ranked AS earlier ON earlier.ticker = later.ticker AND earlier.year = later.year - 1
GROUP BY later.year, earlier.quintile, later.quintile
