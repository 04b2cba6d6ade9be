SELECT symbol, company_name, sector, industry AS sub_sector, market_cap,
       CASE WHEN isfinite(profit) THEN profit END AS profit
FROM company_facts
