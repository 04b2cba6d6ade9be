SELECT sector, avg(dividend_amount) AS average_dividend_payment,
       round(100 * sum(dividend_amount) / nullif(sum(sum(dividend_amount)) OVER (), 0), 2)
           AS dividend_percentage_of_total
FROM {{dividend_fact}} LEFT JOIN company_facts USING (symbol)
GROUP BY sector
ORDER BY average_dividend_payment DESC NULLS LAST, sector NULLS LAST
