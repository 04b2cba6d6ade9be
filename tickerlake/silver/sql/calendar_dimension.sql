SELECT trade_date, strftime(trade_date, '%Y-%m-%d') AS formatted_date,
       year(trade_date)::INTEGER AS year, month(trade_date)::INTEGER AS month, day(trade_date)::INTEGER AS day,
       quarter(trade_date)::INTEGER AS quarter, (isodow(trade_date) % 7 + 1)::INTEGER AS weekday,
       week(trade_date)::INTEGER AS week_number, if(isodow(trade_date) >= 6, 'Yes', 'No') AS is_weekend,
       dayofyear(trade_date)::INTEGER AS day_of_year
FROM stock_bars
GROUP BY trade_date
