WITH month_ends AS (
    FROM {{priced_bars}}
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker, date_trunc('month', trade_date))
)
SELECT month_ends.ticker, trade_date, close_price, count(dividend_amount) AS payment_count,
       coalesce(sum(dividend_amount), 0) AS trailing_dividends, trailing_dividends / close_price AS dividend_yield
FROM month_ends
LEFT JOIN {{valid_payments}} AS paid
    ON paid.ticker = month_ends.ticker AND trade_date::DATE - dividend_date BETWEEN 0 AND 364
GROUP BY month_ends.ticker, trade_date, close_price
