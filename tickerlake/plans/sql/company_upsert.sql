WITH kept AS (
    SELECT symbol, company_name, sector, industry, market_cap, CASE WHEN isfinite(profit) THEN profit END AS profit
    FROM company_facts
), merged AS (
    SELECT symbol, coalesce(fresh.company_name, kept.company_name) AS company_name,
           coalesce(fresh.sector, kept.sector) AS sector, coalesce(fresh.industry, kept.industry) AS industry,
           coalesce(fresh.market_cap, kept.market_cap) AS market_cap, coalesce(fresh.profit, kept.profit) AS profit
    FROM kept FULL JOIN {{company_profile_parse}} AS fresh USING (symbol)
)
SELECT merged.*,
       CASE WHEN kept.symbol IS NULL THEN 'inserted' WHEN merged IS DISTINCT FROM kept THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM merged LEFT JOIN kept ON kept.symbol = merged.symbol
