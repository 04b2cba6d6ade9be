SELECT CAST(row_number() OVER (ORDER BY sector NULLS FIRST) AS INTEGER) AS sector_id, sector
FROM (SELECT DISTINCT sector FROM company_facts)
