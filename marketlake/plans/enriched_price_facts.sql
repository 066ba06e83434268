-- Facts widened with asset and calendar attributes.
SELECT f.price_id, c.coin_id, c.name, c.symbol, f.time_key, t.timestamp, t.date, t.hour,
       f.price_usd, f.market_cap, f.volume_24h, f.price_change_pct_24h, f.snapshot_date
FROM crypto_prices f
JOIN coins c ON c.coin_key = f.coin_key
JOIN time_intervals t ON t.time_key = f.time_key
