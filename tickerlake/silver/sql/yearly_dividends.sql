SELECT ticker, CAST(year(dividend_date) AS INTEGER) AS year,
       count(*) AS payment_count, sum(dividend_amount) AS total_dividends
FROM {{valid_payments}}
GROUP BY ALL
