WITH moves AS (FROM {{daily_stock_metrics}} WHERE open_price > 0 AND close_price > 0), ranked AS (
    SELECT *, 'gainer' AS direction,
           row_number() OVER (PARTITION BY trade_date ORDER BY daily_stockprice_change DESC, ticker) AS place
    FROM moves WHERE daily_stockprice_change > 1
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY trade_date ORDER BY daily_stockprice_change, ticker)
    FROM moves WHERE daily_stockprice_change < 1
)
SELECT trade_date, direction, place::INTEGER AS place, ticker, daily_stockprice_change, daily_transaction
FROM ranked
WHERE place <= 5
