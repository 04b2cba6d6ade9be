WITH companies AS (
    SELECT *, true AS has_company FROM {{company_gap_fill}}
), prices AS (
    SELECT ticker AS symbol, count(*) AS bar_count, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM {{price_landing}} GROUP BY ALL
), dividends AS (
    SELECT symbol, count(*) AS payment_count, sum(dividend_amount) AS total_paid FROM {{dividend_landing}} GROUP BY ALL
)
SELECT symbol, coalesce(has_company, false) AS has_company, company_name, sector, industry,
       coalesce(bar_count, 0) AS bar_count, first_date, last_date,
       coalesce(payment_count, 0) AS payment_count, coalesce(total_paid, 0) AS total_paid
FROM companies FULL JOIN prices USING (symbol) FULL JOIN dividends USING (symbol)
