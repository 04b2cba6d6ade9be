WITH bars AS {{priced_bars}}, listed_days AS (
    SELECT ticker, trade_date
    FROM (SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date FROM bars GROUP BY ALL)
    JOIN (SELECT DISTINCT trade_date FROM stock_bars) ON trade_date BETWEEN first_date AND last_date
)
SELECT ticker, listed_days.trade_date, close_price, bars.trade_date AS price_date,
       bars.trade_date < listed_days.trade_date AS is_filled
FROM listed_days ASOF JOIN bars USING (ticker, trade_date)
