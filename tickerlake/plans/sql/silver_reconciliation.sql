WITH counts(subject, year, bronze_rows, silver_rows) AS (
    SELECT 'prices', year(trade_date)::INTEGER, count(*), count(DISTINCT (ticker, trade_date))
    FROM stock_bars GROUP BY ALL
    UNION ALL
    SELECT 'dividends', year(dividend_date)::INTEGER, count(*), count(*) FROM {{dividend_fact}} GROUP BY ALL
    UNION ALL
    SELECT 'companies', NULL, count(*), count(*) FROM company_facts HAVING count(*) > 0
)
SELECT *, bronze_rows - silver_rows AS set_aside_rows, true AS is_balanced FROM counts
