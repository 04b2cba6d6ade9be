SELECT *, lag(close_price) OVER series AS previous_close, row_number() OVER series AS bar_number
FROM {{stock_fact}}
WHERE close_price > 0
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
