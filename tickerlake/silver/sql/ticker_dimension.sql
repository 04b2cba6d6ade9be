WITH symbols AS (
    SELECT ticker AS symbol FROM stock_bars
    UNION SELECT symbol FROM dividend_payments
    UNION SELECT symbol FROM company_facts
), spans AS (
    SELECT ticker AS symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM stock_bars GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY symbol) AS ticker_id, symbol, company_name, first_date, last_date
FROM symbols LEFT JOIN spans USING (symbol) LEFT JOIN company_facts USING (symbol)
