WITH days AS (SELECT DISTINCT ticker, dividend_date FROM {{valid_payments}} WHERE dividend_amount > 0), waits AS (
    SELECT days.ticker, earlier.dividend_date AS previous_date, days.dividend_date,
           (days.dividend_date - earlier.dividend_date)::INTEGER AS days_waited
    FROM days ASOF JOIN days AS earlier ON earlier.ticker = days.ticker AND days.dividend_date > earlier.dividend_date
)
SELECT *
FROM waits
JOIN (SELECT ticker, median(days_waited) AS usual_days FROM waits GROUP BY ALL HAVING count(*) >= 4) USING (ticker)
WHERE days_waited > 1.5 * usual_days
