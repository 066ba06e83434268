-- Each asset's facts at its own newest minute, by name.
WITH newest AS (
  SELECT coin_key, max(time_key) AS time_key FROM crypto_prices GROUP BY coin_key
),
latest AS (
  SELECT c.coin_id, c.name, c.symbol, f.price_usd, f.market_cap, f.price_change_pct_24h, t.timestamp AS last_updated
  FROM crypto_prices f
  JOIN newest n ON n.coin_key = f.coin_key AND n.time_key = f.time_key
  JOIN coins c ON c.coin_key = f.coin_key
  JOIN time_intervals t ON t.time_key = f.time_key
)
SELECT * FROM latest ORDER BY name, coin_id, price_usd
