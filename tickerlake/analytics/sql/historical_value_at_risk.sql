WITH years AS (
    SELECT ticker, year(trade_date)::INTEGER AS year, count(*) AS return_count, (count(*) + 19) // 20 AS tail,
           list_reverse_sort(list(1000000 * (1 - exp(log_return)))) AS losses
    FROM {{daily_log_returns}}
    GROUP BY ALL
)
SELECT ticker, year, return_count, losses[tail] AS value_at_risk, list_avg(losses[1:tail]) AS expected_shortfall
FROM years
WHERE return_count >= 20
