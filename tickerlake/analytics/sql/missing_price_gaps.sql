SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM {{price_forward_fill}}
WHERE is_filled
GROUP BY ticker, price_date
