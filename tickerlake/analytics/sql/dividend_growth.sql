WITH years AS (
    SELECT ticker AS symbol, year, payment_count, round(total_dividends, 6) AS total_dividends FROM {{yearly_dividends}}
), grown AS (
    SELECT years.*, years.total_dividends / earlier.total_dividends - 1 AS growth
    FROM years
    LEFT JOIN years AS earlier
        ON earlier.symbol = years.symbol AND earlier.year = years.year - 1 AND earlier.total_dividends > 0
), runs AS (
    SELECT *, count(*) FILTER (coalesce(growth, 0) <= 0) OVER (PARTITION BY symbol ORDER BY year) AS run FROM grown
)
SELECT * EXCLUDE (run), (row_number() OVER (PARTITION BY symbol, run ORDER BY year) - 1)::INTEGER AS raise_streak
FROM runs
