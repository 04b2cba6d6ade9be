SELECT bars.ticker, trade_date, close_price, beginning_price, ending_price,
       close_price / nullif(beginning_price, 0) - 1 AS ytd_return,
       ending_price / nullif(close_price, 0) - 1 AS rest_of_year_return
FROM {{stock_fact}} AS bars
JOIN {{yearly_price_endpoints}} AS ends ON ends.ticker = bars.ticker AND ends.year = year(trade_date)
