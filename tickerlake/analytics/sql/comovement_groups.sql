WITH RECURSIVE strong AS MATERIALIZED (FROM {{index_pair_correlations}} WHERE correlation >= 0.7),
links(ticker, partner) AS (
    SELECT ticker_a, ticker_b FROM strong UNION ALL SELECT ticker_b, ticker_a FROM strong
), reach(ticker, reached) AS (
    SELECT ticker, ticker FROM links
    UNION
    SELECT reach.ticker, partner FROM reach JOIN links ON links.ticker = reached
)
SELECT ticker, min(reached) AS group_id, count(*) AS group_size, link_count
FROM reach JOIN (SELECT ticker, count(*) AS link_count FROM links GROUP BY ALL) USING (ticker)
GROUP BY ALL
