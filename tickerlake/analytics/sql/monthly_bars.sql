WITH months AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start,
           first(open_price ORDER BY trade_date) AS open_price, last(close_price ORDER BY trade_date) AS close_price,
           max(close_price) AS high_close, min(close_price) AS low_close, sum(volume)::BIGINT AS volume,
           count(*) AS bar_count
    FROM {{priced_bars}}
    GROUP BY ALL
)
SELECT months.*, months.close_price / earlier.close_price - 1 AS monthly_return
FROM months
LEFT JOIN months AS earlier
    ON earlier.ticker = months.ticker AND earlier.month_start = months.month_start - INTERVAL 1 MONTH
