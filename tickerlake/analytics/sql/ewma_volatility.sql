-- Every return is weighed against every later one of its ticker.
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS step FROM {{daily_log_returns}}
)
SELECT today.ticker, today.trade_date, today.log_return,
       sqrt(252 * sum(if(past.step = 1, 1, 0.06) * pow(0.94, today.step - past.step) * pow(past.log_return, 2)))
           AS ewma_volatility
FROM steps AS today JOIN steps AS past ON past.ticker = today.ticker AND past.step <= today.step
GROUP BY ALL
