SELECT 'weekly_trend' AS report, row_number() OVER (ORDER BY week_number)::INTEGER AS place,
       week_number::VARCHAR AS label, NULL::INTEGER AS year, avg_close AS first_figure, avg_volume AS second_figure
FROM {{weekly_trend}}
UNION ALL
SELECT 'best_tsr', row_number() OVER (ORDER BY tsr DESC NULLS LAST, ticker, year)::INTEGER, ticker, year, tsr, NULL
FROM {{best_tsr}}
UNION ALL
SELECT 'worst_tsr', row_number() OVER (ORDER BY tsr NULLS FIRST, ticker, year)::INTEGER, ticker, year, tsr, NULL
FROM {{worst_tsr}}
UNION ALL
SELECT 'best_tsr_change', row_number() OVER (ORDER BY round(tsr_change, 3) DESC NULLS LAST, ticker, year)::INTEGER,
       ticker, year, tsr_change, previous_tsr
FROM {{best_tsr_change}}
UNION ALL
SELECT 'sector_dividend_share',
       row_number() OVER (ORDER BY average_dividend_payment DESC NULLS LAST, sector NULLS LAST)::INTEGER,
       sector, NULL, average_dividend_payment, dividend_percentage_of_total
FROM {{sector_dividend_share}}
