WITH priced AS (
    SELECT ticker FROM stock_bars WHERE isfinite(close_price) AND close_price > 0
    UNION SELECT ticker FROM {{all_quotes}} WHERE close_price > 0
), profiled AS (
    SELECT symbol FROM company_facts UNION SELECT symbol FROM {{usable_profiles}}
), members AS (
    SELECT symbol, count(*) AS index_count FROM {{index_snapshot_members}} WHERE next_fetched_at IS NULL GROUP BY ALL
), needs AS (
    SELECT symbol AS ticker, index_count,
           symbol NOT IN (FROM priced) AS needs_prices, symbol NOT IN (FROM profiled) AS needs_profile
    FROM members
)
SELECT * FROM needs WHERE needs_prices OR needs_profile
