WITH event_bars AS (SELECT DISTINCT ticker, trade_date, bar_number FROM {{payments_on_bars}}
                    WHERE trade_date::DATE - dividend_date <= 7)
SELECT year(event_bars.trade_date)::INTEGER AS year, (bars.bar_number - event_bars.bar_number)::INTEGER AS day_offset,
       count(*) AS event_count, avg(ln(close_price / previous_close)) AS mean_return,
       avg((close_price < previous_close)::INTEGER) AS falling_share
FROM event_bars
JOIN {{priced_bars}} AS bars ON bars.ticker = event_bars.ticker AND abs(bars.bar_number - event_bars.bar_number) <= 5
WHERE previous_close IS NOT NULL
GROUP BY ALL
