-- Every tr of each page's members table. A page without such a table has one row of nulls.
WITH tables AS (
    SELECT page_id, url, fetched_at,
           list_filter(
               regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table\b.*?</table\s*>'),
               lambda markup: list_contains(
                   regexp_split_to_array(
                       regexp_extract(markup, '(?i)^<table[^>]*?\sclass\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1),
                       '[\s"'']+'),
                   'wikitable')
           )[1] AS members
    FROM listing_pages
)
SELECT page_id, url, fetched_at, members IS NOT NULL AS has_table, CAST(number - 1 AS INTEGER) AS row_position,
       regexp_extract_all(markup, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1) AS cells
FROM tables
LEFT JOIN unnest(regexp_extract_all(members, '(?is)<tr\b.*?</tr\s*>')) WITH ORDINALITY AS found(markup, number) ON true
