WITH years AS {{annual_tsr}}
SELECT later.ticker, later.year, later.tsr, earlier.tsr AS previous_tsr, later.tsr - earlier.tsr AS tsr_change
FROM years AS later ASOF JOIN years AS earlier ON later.ticker = earlier.ticker AND later.year > earlier.year
WHERE earlier.tsr IS NOT NULL
ORDER BY round(tsr_change, 3) DESC NULLS LAST, later.ticker, later.year
LIMIT 5
