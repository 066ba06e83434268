-- Per asset and UTC day: first, highest, lowest and last stored price.
WITH h AS (
  SELECT f.coin_key, f.price_id, f.price_usd, t.timestamp, CAST(t.timestamp AS DATE) AS day
  FROM crypto_prices f JOIN time_intervals t ON t.time_key = f.time_key
),
d AS (
  SELECT coin_key, day,
         arg_min(price_usd, (timestamp, price_id, price_usd)) AS open_usd, max(price_usd) AS high_usd,
         min(price_usd) AS low_usd, arg_max(price_usd, (timestamp, price_id, price_usd)) AS close_usd,
         count(*) AS points, min(timestamp) AS first_at, max(timestamp) AS last_at
  FROM h GROUP BY coin_key, day
)
SELECT c.coin_id, c.name, c.symbol, d.day, d.open_usd, d.high_usd, d.low_usd, d.close_usd, d.points,
       d.first_at, d.last_at
FROM d JOIN coins c ON c.coin_key = d.coin_key
ORDER BY c.name, c.coin_id, d.day
