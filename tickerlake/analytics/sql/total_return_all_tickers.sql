WITH years AS (
    SELECT ticker, year(trade_date)::INTEGER AS year,
           arg_min(close_price, trade_date) AS beginning_price, arg_max(close_price, trade_date) AS ending_price
    FROM {{priced_bars}} GROUP BY ALL
)
SELECT ticker, year, beginning_price, ending_price, coalesce(total_dividends, 0) AS total_dividends,
       ending_price / beginning_price - 1 AS price_return,
       coalesce(total_dividends, 0) / beginning_price AS dividend_return, price_return + dividend_return AS total_return
FROM years LEFT JOIN {{yearly_dividends}} USING (ticker, year)
