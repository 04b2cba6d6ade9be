SELECT ticker, year, return_count, volatility, annual_volatility FROM {{yearly_volatility}}
