-- Every delivery that may raise an alert. Which one of a bar does depends on the order of arrival.
SELECT ticker, trade_date, if(close_price > open_price, 'up', 'down') AS direction, fetched_at,
       close_price / open_price AS daily_stockprice_change
FROM stock_bars
WHERE isfinite(open_price) AND open_price > 0 AND isfinite(close_price) AND close_price > 0
  AND (close_price / open_price >= 1.1 OR close_price / open_price <= 0.9)
