-- Mean stored price per asset and clock hour with data.
SELECT c.coin_id, c.name, c.symbol, date_trunc('hour', t.timestamp) AS hour,
       CAST(avg(f.price_usd) AS DOUBLE) AS avg_price_usd
FROM crypto_prices f
JOIN coins c ON c.coin_key = f.coin_key
JOIN time_intervals t ON t.time_key = f.time_key
GROUP BY c.coin_key, c.coin_id, c.name, c.symbol, date_trunc('hour', t.timestamp)
ORDER BY c.name, c.coin_id, hour
