SELECT sector, year,
       row_number() OVER (PARTITION BY sector, year ORDER BY tsr / annual_volatility DESC, ticker)::INTEGER AS place,
       ticker, tsr, annual_volatility, tsr / annual_volatility AS return_per_risk
FROM {{company_year_scorecard}}
WHERE tsr IS NOT NULL AND annual_volatility > 0 AND sector IS NOT NULL
QUALIFY place <= 5
