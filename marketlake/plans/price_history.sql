-- The flagship asset's stored history, oldest first.
SELECT c.name, c.symbol, f.price_usd, f.market_cap, f.price_change_pct_24h, t.timestamp
FROM crypto_prices f
JOIN coins c ON c.coin_key = f.coin_key
JOIN time_intervals t ON t.time_key = f.time_key
WHERE c.coin_id = 'orvantis'
ORDER BY t.timestamp, f.price_usd
