WITH newest AS (
    SELECT symbol, payments FROM dividend_histories
    WHERE payments IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, history_id DESC) = 1
), paid AS (
    SELECT symbol, timezone('America/New_York', timezone('UTC', payment.paid_at)) AS local_time, payment.amount
    FROM (SELECT symbol, unnest(payments) AS payment FROM newest)
)
SELECT symbol, strftime(local_time, '%Y-%m-%d') AS dividend_date, amount AS dividend_amount
FROM paid
WHERE isfinite(amount) AND local_time BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2026-04-15 12:00:00'
