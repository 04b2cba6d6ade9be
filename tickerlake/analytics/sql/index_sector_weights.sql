WITH sectors AS (
    SELECT url, sector, count(*) AS member_count, sum(market_cap) FILTER (market_cap > 0)::DOUBLE AS total_market_cap
    FROM {{index_snapshot_members}} LEFT JOIN company_facts USING (symbol)
    WHERE next_fetched_at IS NULL
    GROUP BY url, sector
)
SELECT *, total_market_cap / sum(total_market_cap) OVER (PARTITION BY url) AS weight FROM sectors
