WITH bars AS (
    SELECT *, max(close_price) OVER past_year AS high, min(close_price) OVER past_year AS low
    FROM {{priced_bars}}
    WINDOW past_year AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
), counted AS (
    SELECT trade_date, count(*) FILTER (close_price > previous_close) AS advancers,
           count(*) FILTER (close_price < previous_close) AS decliners,
           count(*) FILTER (close_price = previous_close) AS unchanged,
           count(*) FILTER (bar_number > 252 AND close_price > high) AS new_highs,
           count(*) FILTER (bar_number > 252 AND close_price < low) AS new_lows
    FROM bars GROUP BY ALL
)
SELECT *, sum(advancers - decliners) OVER (ORDER BY trade_date)::BIGINT AS advance_decline_line FROM counted
