SELECT symbol,
       CASE WHEN regexp_full_match(dividend_date, '\d{4}-\d{2}-\d{2}') AND dividend_date >= '0001'
            THEN TRY_CAST(dividend_date AS DATE) END AS dividend_date,
       CASE WHEN isfinite(dividend_amount) THEN dividend_amount END AS dividend_amount
FROM dividend_payments
