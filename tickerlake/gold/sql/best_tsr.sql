SELECT ticker, year, tsr FROM {{annual_tsr}} ORDER BY tsr DESC NULLS LAST, ticker, year LIMIT 5
