-- One row per member of each snapshot, with the times of the snapshots before and after.
WITH members AS (
    SELECT DISTINCT url, fetched_at, symbol
    FROM {{listing_extract}} JOIN listing_pages USING (page_id)
    QUALIFY page_id = max(page_id) OVER (PARTITION BY url, fetched_at)
), snapshots AS (
    SELECT url, fetched_at, count(*) AS member_count,
           lag(fetched_at) OVER fetches AS previous_fetched_at, lead(fetched_at) OVER fetches AS next_fetched_at
    FROM members
    GROUP BY url, fetched_at
    WINDOW fetches AS (PARTITION BY url ORDER BY fetched_at)
)
SELECT * FROM members JOIN snapshots USING (url, fetched_at)
