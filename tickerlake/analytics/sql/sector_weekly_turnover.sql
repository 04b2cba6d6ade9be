WITH weeks AS (
    SELECT sector, date_trunc('week', trade_date)::DATE AS week_start, sum(volume * close_price) AS traded_value,
           count(DISTINCT ticker) AS ticker_count
    FROM {{priced_bars}} LEFT JOIN company_facts ON symbol = ticker
    WHERE volume > 0
    GROUP BY ALL
)
SELECT weeks.*, weeks.traded_value / sum(weeks.traded_value) OVER (PARTITION BY weeks.week_start) AS market_share,
       weeks.traded_value / earlier.traded_value - 1 AS weekly_change
FROM weeks
LEFT JOIN weeks AS earlier
    ON earlier.sector IS NOT DISTINCT FROM weeks.sector AND earlier.week_start = weeks.week_start - 7
