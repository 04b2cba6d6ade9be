WITH levels AS {{reinvested_total_return}}, days AS (SELECT DISTINCT trade_date FROM stock_bars), picks AS (
    SELECT sector, fact.ticker, year + 1 AS held_in, holding_value AS bought_at
    FROM {{annual_tsr}} AS fact JOIN company_facts ON symbol = fact.ticker
    ASOF JOIN levels ON levels.ticker = fact.ticker AND make_date(year, 12, 31)::TIMESTAMP >= levels.trade_date
    WHERE sector IS NOT NULL AND tsr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sector, year ORDER BY tsr DESC, fact.ticker) <= 5
), moves AS (
    SELECT sector, days.trade_date, count(*) AS holdings, avg(holding_value / bought_at) AS growth
    FROM picks JOIN days ON year(days.trade_date) = held_in
    ASOF JOIN levels ON levels.ticker = picks.ticker AND days.trade_date >= levels.trade_date
    GROUP BY ALL
), whole_years AS (
    SELECT sector, year(trade_date) AS held_in, arg_max(growth, trade_date) AS growth FROM moves GROUP BY ALL
), sector_days AS (
    SELECT DISTINCT sector, trade_date FROM picks JOIN days ON year(trade_date) >= held_in
)
SELECT sector, trade_date, coalesce(holdings, 0)::INTEGER AS holding_count,
       1000000 * coalesce(moves.growth, 1) * coalesce((
           SELECT product(whole_years.growth) FROM whole_years
           WHERE whole_years.sector = sector_days.sector AND held_in < year(sector_days.trade_date)
       ), 1) AS portfolio_value
FROM sector_days LEFT JOIN moves USING (sector, trade_date)
