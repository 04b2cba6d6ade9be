WITH ratios AS (
    SELECT *, close_price / nullif(lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date), 0) AS ratio
    FROM {{stock_fact}}
)
SELECT ticker, trade_date, close_price, CASE WHEN ratio > 0 THEN ln(ratio) END AS log_return FROM ratios
