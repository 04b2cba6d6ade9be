SELECT DISTINCT sector_id, sectors.sector, sub_sector_id, sub_sector
FROM company_facts
JOIN {{sector_dimension}} AS sectors ON sectors.sector IS NOT DISTINCT FROM company_facts.sector
JOIN {{sub_sector_dimension}} ON sub_sector IS NOT DISTINCT FROM industry
