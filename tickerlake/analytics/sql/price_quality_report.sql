WITH delivered AS (
    SELECT ticker, count(*) AS raw_rows FROM stock_bars GROUP BY ALL
), bars AS (
    SELECT ticker, count(*) AS bar_count, count(*) - count(close_price) AS missing_closes,
           count(*) FILTER (close_price <= 0) AS non_positive_closes,
           count(*) FILTER (coalesce(open_price, 0) <= 0) AS bad_opens, count(*) - count(volume) AS missing_volumes
    FROM {{stock_fact}} GROUP BY ALL
), priced AS (
    SELECT ticker, count(*) FILTER (close_price > 2 * previous_close OR 2 * close_price < previous_close) AS jumps,
           max(trade_date) AS last_priced_date
    FROM {{priced_bars}} GROUP BY ALL
)
SELECT * REPLACE (coalesce(jumps, 0) AS jumps) FROM delivered JOIN bars USING (ticker) LEFT JOIN priced USING (ticker)
