SELECT ticker, trade_date, close_price, previous_close,
       lead(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_close,
       sqrt(previous_close * next_close) AS repaired_close
FROM {{priced_bars}}
QUALIFY (close_price > 3 * previous_close AND close_price > 3 * next_close)
     OR (close_price < previous_close / 3 AND close_price < next_close / 3)
