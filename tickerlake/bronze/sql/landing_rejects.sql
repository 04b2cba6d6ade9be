WITH cases(source_table, source_id, reason) AS (
    SELECT 'listing_pages', page_id, CASE WHEN has_table THEN 'short_row' ELSE 'no_table' END
    FROM {{listing_table_rows}} WHERE NOT has_table OR (row_position > 0 AND len(cells) < 4)
    UNION ALL
    SELECT 'price_downloads', download_id, 'failed_fetch' FROM price_downloads WHERE quotes IS NULL
    UNION ALL
    SELECT 'price_downloads', download_id, 'no_ticker'
    FROM (SELECT download_id, unnest(quotes) AS quote FROM price_downloads) WHERE quote.ticker IS NULL
    UNION ALL
    SELECT 'company_profiles', profile_id, CASE WHEN info IS NULL THEN 'failed_fetch' ELSE 'not_object' END
    FROM company_profiles ANTI JOIN {{usable_profiles}} USING (profile_id)
    UNION ALL
    SELECT 'dividend_histories', history_id, 'failed_fetch' FROM dividend_histories WHERE payments IS NULL
    UNION ALL
    SELECT 'dividend_histories', history_id, 'bad_payment'
    FROM (SELECT history_id, unnest(payments) AS payment FROM dividend_histories)
    WHERE payment.paid_at IS NULL OR payment.amount IS NULL OR NOT isfinite(payment.amount)
)
SELECT source_table, source_id, reason, count(*) AS case_count FROM cases GROUP BY ALL
