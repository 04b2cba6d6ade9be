SELECT symbol, company_name, sector, industry, market_cap, profit
FROM {{usable_profiles}}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, profile_id DESC) = 1
