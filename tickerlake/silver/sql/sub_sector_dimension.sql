SELECT CAST(99 + row_number() OVER (ORDER BY industry NULLS FIRST) AS INTEGER) AS sub_sector_id, industry AS sub_sector
FROM (SELECT DISTINCT industry FROM company_facts)
