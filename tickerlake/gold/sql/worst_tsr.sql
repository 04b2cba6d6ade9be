SELECT ticker, year, tsr FROM {{annual_tsr}} ORDER BY tsr NULLS FIRST, ticker, year LIMIT 5
