-- Each positive payment with the first positive close on or after its date.
SELECT paid.*, trade_date, bar_number
FROM {{valid_payments}} AS paid
ASOF JOIN {{priced_bars}} AS bars ON paid.ticker = bars.ticker AND dividend_date::TIMESTAMP <= trade_date
WHERE dividend_amount > 0
