SELECT ticker, trade_date,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       volume
FROM stock_bars
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC) = 1
