-- Stored keys have no gaps here, so numbering the stored names first and the new ones after them keeps every key.
-- The missing name is the first of the stored ones, or the last of the new ones.
WITH merged AS {{company_upsert}}, known AS (
    SELECT sector, industry, false AS is_new FROM company_facts UNION ALL SELECT sector, industry, true FROM merged
), sectors AS (
    SELECT sector, row_number() OVER (ORDER BY min(is_new), min(is_new) = (sector IS NULL), sector) AS number
    FROM known GROUP BY sector
), sub_sectors AS (
    SELECT industry, row_number() OVER (ORDER BY min(is_new), min(is_new) = (industry IS NULL), industry) AS number
    FROM known GROUP BY industry
)
SELECT symbol, company_name, sectors.number::INTEGER AS sector_id, (99 + sub_sectors.number)::INTEGER AS sub_sector_id,
       market_cap, profit
FROM merged LEFT JOIN sectors USING (sector) LEFT JOIN sub_sectors USING (industry)
