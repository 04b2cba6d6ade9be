SELECT *, volume * close_price AS daily_transaction, close_price / nullif(open_price, 0) AS daily_stockprice_change
FROM {{stock_fact}}
