SELECT ticker, trade_date, open_price, close_price, volume
FROM {{newest_quotes}}
WHERE trade_date < TIMESTAMP '2026-04-15'
