WITH years AS (
    SELECT *, (ending_price + total_dividends) / nullif(beginning_price, 0) AS growth
    FROM {{yearly_price_endpoints}} JOIN {{yearly_dividends}} USING (ticker, year)
)
SELECT ticker, year, beginning_price, ending_price, total_dividends,
       round(growth - 1, 3) AS tsr, round(growth * 1000000, 2) AS return_value
FROM years
