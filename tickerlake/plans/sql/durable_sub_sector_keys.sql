WITH kept AS {{sub_sector_dimension}}, unseen AS (
    SELECT industry FROM {{company_profile_parse}} WHERE industry IS NOT NULL EXCEPT SELECT sub_sector FROM kept
)
SELECT sub_sector_id, sub_sector, false AS is_new FROM kept
UNION ALL
SELECT CAST((SELECT coalesce(max(sub_sector_id), 99) FROM kept) + row_number() OVER (ORDER BY industry) AS INTEGER),
       industry, true
FROM unseen
