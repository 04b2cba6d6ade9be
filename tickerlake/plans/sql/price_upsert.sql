WITH kept AS {{stock_fact}}, landed AS {{price_landing}}
SELECT landed.*,
       CASE WHEN kept.ticker IS NULL THEN 'inserted'
            WHEN (landed.open_price, landed.close_price, landed.volume)
                 IS DISTINCT FROM (kept.open_price, kept.close_price, kept.volume) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM landed LEFT JOIN kept ON kept.ticker = landed.ticker AND kept.trade_date = landed.trade_date
UNION ALL
SELECT *, 'unchanged' FROM kept ANTI JOIN landed USING (ticker, trade_date)
