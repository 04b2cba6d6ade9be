WITH members AS {{index_snapshot_members}}, later AS (
    SELECT url, fetched_at, symbol, previous_fetched_at FROM members WHERE previous_fetched_at IS NOT NULL
), earlier(url, fetched_at, symbol, previous_fetched_at) AS (
    SELECT url, next_fetched_at, symbol, fetched_at FROM members WHERE next_fetched_at IS NOT NULL
)
SELECT url, fetched_at, symbol, 'added' AS change_type, previous_fetched_at FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT url, fetched_at, symbol, 'removed', previous_fetched_at FROM (FROM earlier EXCEPT FROM later)
