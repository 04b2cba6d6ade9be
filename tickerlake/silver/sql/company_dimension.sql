SELECT symbol, company_name, sector_id, sub_sector_id, market_cap, CASE WHEN isfinite(profit) THEN profit END AS profit
FROM company_facts
LEFT JOIN {{sector_dimension}} USING (sector)
LEFT JOIN {{sub_sector_dimension}} ON sub_sector = industry
