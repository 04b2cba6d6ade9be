WITH listed AS (
    SELECT sector, gics_sector AS listed_sector
    FROM company_facts
    WHERE trim(gics_sector, ' ') <> ''
    GROUP BY sector, gics_sector
    QUALIFY row_number() OVER (PARTITION BY sector ORDER BY count(*) DESC, gics_sector) = 1
), spellings AS (
    SELECT sector, count(*) AS company_count FROM company_facts WHERE trim(sector, ' ') <> '' GROUP BY ALL
)
SELECT *, first_value(sector) OVER (PARTITION BY lower(trim(coalesce(listed_sector, sector), ' '))
                                    ORDER BY company_count DESC, sector) AS preferred_sector
FROM spellings LEFT JOIN listed USING (sector)
