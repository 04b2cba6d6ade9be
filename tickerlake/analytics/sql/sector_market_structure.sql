WITH companies AS (SELECT *, CASE WHEN market_cap > 0 THEN market_cap END AS cap FROM company_facts)
SELECT sector, industry AS sub_sector, count(*) AS company_count, sum(cap)::DOUBLE AS total_market_cap,
       sum(cap) / sum(sum(cap)) OVER (PARTITION BY sector) AS share_of_sector,
       sum(profit * cap) FILTER (isfinite(profit)) / sum(cap) FILTER (isfinite(profit)) AS weighted_profit,
       first(symbol ORDER BY cap DESC, symbol) FILTER (cap IS NOT NULL) AS largest_symbol
FROM companies
GROUP BY sector, industry
