WITH newest AS (
    SELECT symbol, payments,
           least(timezone('America/New_York', timezone('UTC', fetched_at))::DATE, DATE '2026-04-15') AS first_open_day
    FROM (SELECT *, false AS is_refetch FROM dividend_histories UNION ALL SELECT *, true FROM dividend_refetches)
    WHERE payments IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, is_refetch DESC, history_id DESC) = 1
), paid AS (
    SELECT symbol, timezone('America/New_York', timezone('UTC', payment.paid_at))::DATE AS dividend_date,
           payment.amount, first_open_day
    FROM (SELECT symbol, first_open_day, unnest(payments) AS payment FROM newest)
)
SELECT kept.* FROM {{dividend_fact}} AS kept
ANTI JOIN newest
    ON newest.symbol = kept.symbol AND dividend_date >= DATE '2023-01-01' AND dividend_date < first_open_day
UNION ALL
SELECT symbol, dividend_date, amount FROM paid
WHERE isfinite(amount) AND dividend_date >= DATE '2023-01-01' AND dividend_date < first_open_day
