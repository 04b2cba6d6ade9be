WITH known AS (FROM {{annual_tsr}} WHERE tsr IS NOT NULL), ranked AS (
    SELECT *, 'best' AS side, row_number() OVER (PARTITION BY year ORDER BY tsr DESC, ticker) AS place FROM known
    UNION ALL
    SELECT *, 'worst', row_number() OVER (PARTITION BY year ORDER BY tsr, ticker) FROM known
)
SELECT year, side, place::INTEGER AS place, ticker, company_name, sector, tsr
FROM ranked LEFT JOIN company_facts ON symbol = ticker
WHERE place <= 5
