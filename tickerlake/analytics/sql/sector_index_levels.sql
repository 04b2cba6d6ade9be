WITH sector_days AS (
    SELECT sector, trade_date, count(*) AS ticker_count, avg(close_price / previous_close - 1) AS mean_gain
    FROM {{priced_bars}} JOIN company_facts ON symbol = ticker
    WHERE sector IS NOT NULL AND previous_close IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * product(1 + mean_gain) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level FROM sector_days
