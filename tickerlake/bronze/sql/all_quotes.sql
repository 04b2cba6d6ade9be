SELECT quote.ticker, trade_date,
       CASE WHEN isfinite(quote.open_price) THEN quote.open_price END AS open_price,
       CASE WHEN isfinite(quote.close_price) THEN quote.close_price END AS close_price,
       quote.volume, fetched_at, download_id, place
FROM (SELECT * EXCLUDE (quotes), unnest(quotes) AS quote, generate_subscripts(quotes, 1) AS place FROM price_downloads)
WHERE quote.ticker IS NOT NULL
