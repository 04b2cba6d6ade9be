SELECT symbol AS ticker, dividend_date, dividend_amount
FROM {{dividend_fact}}
WHERE dividend_date IS NOT NULL AND dividend_amount IS NOT NULL
