SELECT ticker, trade_date, open_price, close_price, volume, fetched_at FROM {{newest_quotes}}
