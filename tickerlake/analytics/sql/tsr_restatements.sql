-- The deliveries known at closing take the name of the stored ones in the embedded statement.
WITH timely AS (FROM stock_bars WHERE fetched_at::DATE <= make_date(year(trade_date), 12, 31) + 35), at_closing AS (
    WITH stock_bars AS (FROM timely)
    SELECT ticker, year, true AS is_there, tsr AS closing_tsr FROM {{annual_tsr}}
)
SELECT ticker, year, is_there IS NOT NULL AS existed_at_closing, closing_tsr, tsr
FROM {{annual_tsr}} LEFT JOIN at_closing USING (ticker, year)
WHERE NOT existed_at_closing OR tsr IS DISTINCT FROM closing_tsr
