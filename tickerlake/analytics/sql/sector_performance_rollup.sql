SELECT year, ['sub_sector', 'sector', 'market'][1 + grouping(sector) + grouping(sub_sector)] AS grain,
       sector, sub_sector, count(*) AS ticker_count, avg(tsr) AS mean_tsr, median(tsr) AS median_tsr,
       sum(tsr * market_cap) FILTER (market_cap > 0) / sum(market_cap) FILTER (market_cap > 0) AS cap_weighted_tsr,
       avg(annual_volatility) AS mean_volatility
FROM {{company_year_scorecard}}
WHERE tsr IS NOT NULL
GROUP BY year, ROLLUP (sector, sub_sector)
