SELECT * EXCLUDE (download_id, place)
FROM {{all_quotes}}
WHERE trade_date >= TIMESTAMP '2023-01-01'
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, download_id DESC, place DESC) = 1
