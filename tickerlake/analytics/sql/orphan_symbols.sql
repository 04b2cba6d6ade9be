WITH lost(symbol, problem) AS (
    SELECT ticker, 'prices_without_company' FROM stock_bars ANTI JOIN company_facts ON symbol = ticker
    UNION ALL
    SELECT symbol, 'dividends_without_company' FROM dividend_payments ANTI JOIN company_facts USING (symbol)
    UNION ALL
    SELECT symbol, 'dividends_without_prices' FROM dividend_payments ANTI JOIN stock_bars ON symbol = ticker
    UNION ALL
    SELECT symbol, 'company_without_prices' FROM company_facts ANTI JOIN stock_bars ON symbol = ticker
)
SELECT symbol, problem, count(*) AS row_count FROM lost GROUP BY ALL
