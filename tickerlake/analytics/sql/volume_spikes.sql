SELECT ticker, trade_date, volume, median(volume) OVER recent AS usual_volume, volume / usual_volume AS volume_ratio
FROM {{stock_fact}}
WHERE volume > 0
WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND volume > 4 * usual_volume
