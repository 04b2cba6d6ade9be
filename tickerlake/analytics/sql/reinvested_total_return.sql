WITH received AS (
    SELECT ticker, trade_date, sum(dividend_amount) AS paid FROM {{payments_on_bars}} WHERE bar_number > 1 GROUP BY ALL
)
SELECT ticker, trade_date, close_price, coalesce(paid, 0) AS dividend,
       1000000 / first_value(close_price) OVER so_far * product(1 + dividend / close_price) OVER so_far AS shares_held,
       shares_held * close_price AS holding_value
FROM {{priced_bars}} LEFT JOIN received USING (ticker, trade_date)
WINDOW so_far AS (PARTITION BY ticker ORDER BY trade_date)
