WITH bars AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS high,
           close_price / high - 1 AS drawdown
    FROM {{priced_bars}}
), troughs AS (
    SELECT ticker, high, drawdown, CASE WHEN drawdown < 0 THEN trade_date END AS trough_date
    FROM bars QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown, trade_date) = 1
)
SELECT ticker, troughs.drawdown AS max_drawdown,
       max(trade_date) FILTER (trade_date < trough_date AND close_price = troughs.high) AS peak_date, trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND close_price >= troughs.high) AS recovery_date
FROM troughs JOIN bars USING (ticker)
GROUP BY ALL
