-- Mean stored price and number of facts per asset and UTC day with data.
SELECT c.coin_id, c.name, c.symbol, CAST(t.timestamp AS DATE) AS day,
       CAST(avg(f.price_usd) AS DOUBLE) AS avg_price_usd, count(*) AS points
FROM crypto_prices f
JOIN coins c ON c.coin_key = f.coin_key
JOIN time_intervals t ON t.time_key = f.time_key
GROUP BY c.coin_key, c.coin_id, c.name, c.symbol, CAST(t.timestamp AS DATE)
ORDER BY c.name, c.coin_id, day
