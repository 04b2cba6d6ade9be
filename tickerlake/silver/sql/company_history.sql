WITH fetches AS (
    FROM {{usable_profiles}} QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY profile_id DESC) = 1
), filled AS (
    SELECT symbol, fetched_at, last_value(company_name IGNORE NULLS) OVER so_far AS company_name,
           last_value(sector IGNORE NULLS) OVER so_far AS sector,
           last_value(industry IGNORE NULLS) OVER so_far AS industry
    FROM fetches
    WINDOW so_far AS (PARTITION BY symbol ORDER BY fetched_at)
), starts AS (
    FROM filled
    QUALIFY [company_name, sector, industry]
            IS DISTINCT FROM lag([company_name, sector, industry]) OVER (PARTITION BY symbol ORDER BY fetched_at)
)
SELECT symbol, CAST(row_number() OVER versions AS INTEGER) AS version_number, company_name, sector, industry,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY symbol ORDER BY fetched_at)
