-- All stored rows of the market's newest minute.
SELECT c.coin_id, c.name, c.symbol, f.price_usd, f.market_cap, f.volume_24h, f.price_change_pct_24h, f.collected_at
FROM crypto_prices f JOIN coins c ON c.coin_key = f.coin_key
WHERE f.time_key = (SELECT max(time_key) FROM crypto_prices)
