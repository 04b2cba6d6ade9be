WITH delivered AS (
    SELECT symbol, count(*) AS raw_rows, count(*) - count(DISTINCT (dividend_date, dividend_amount)) AS repeated_rows
    FROM dividend_payments GROUP BY ALL
), findings AS (
    SELECT symbol, count(*) - count(dividend_date) AS bad_dates,
           count(dividend_date) - count(trade_date) AS off_calendar_dates,
           count(*) - count(dividend_amount) AS missing_amounts,
           count(*) FILTER (dividend_amount <= 0) AS non_positive_amounts
    FROM {{dividend_fact}} LEFT JOIN (SELECT DISTINCT trade_date FROM stock_bars) ON trade_date = dividend_date
    GROUP BY ALL
)
SELECT * FROM delivered JOIN findings USING (symbol)
