SELECT sector, trade_date, count(*) AS ticker_count, CAST(sum(volume) AS BIGINT) AS total_volume,
       sum(volume * close_price) AS traded_value
FROM {{stock_fact}} LEFT JOIN company_facts ON symbol = ticker
WHERE volume > 0 AND close_price > 0
GROUP BY ALL
