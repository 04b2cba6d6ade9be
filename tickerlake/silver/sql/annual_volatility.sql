SELECT ticker, year, annual_volatility FROM {{yearly_volatility}} QUALIFY year < max(year) OVER ()
