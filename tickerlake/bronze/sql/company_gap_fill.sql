WITH listings AS (
    SELECT symbol, entities, gics_sector, gics_industry
    FROM {{listing_extract}} JOIN listing_pages USING (page_id)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, page_id DESC, row_position DESC) = 1
)
SELECT symbol, coalesce(company_name, entities) AS company_name, coalesce(sector, gics_sector) AS sector,
       coalesce(industry, gics_industry) AS industry, market_cap, profit, entities, gics_sector, gics_industry
FROM {{company_profile_parse}} LEFT JOIN listings USING (symbol)
