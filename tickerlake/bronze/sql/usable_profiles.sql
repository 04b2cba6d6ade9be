WITH objects AS (
    SELECT symbol, fetched_at, profile_id, CASE WHEN json_valid(info) THEN info END AS profile FROM company_profiles
)
SELECT symbol, fetched_at, profile_id,
       nullif(profile ->> 'shortName', 'N/A') AS company_name,
       nullif(profile ->> 'sector', 'N/A') AS sector,
       nullif(profile ->> 'industry', 'N/A') AS industry,
       TRY_CAST(profile ->> 'marketCap' AS BIGINT) AS market_cap,
       CASE WHEN isfinite(TRY_CAST(profile ->> 'profitMargins' AS DOUBLE))
            THEN TRY_CAST(profile ->> 'profitMargins' AS DOUBLE) END AS profit
FROM objects
WHERE json_type(profile) = 'OBJECT'
