-- Facts of the repaired warehouse: one key per asset, one fact per asset and minute, no fact without an asset.
WITH keys AS (
  SELECT coin_key, min(coin_id) AS coin_id
  FROM coins WHERE coin_key IS NOT NULL AND coin_id IS NOT NULL
  GROUP BY coin_key
),
moved AS (SELECT coin_key, min(coin_key) OVER (PARTITION BY coin_id) AS kept_key FROM keys),
ranked AS (
  SELECT f.*, m.kept_key, row_number() OVER (PARTITION BY m.kept_key, f.time_key ORDER BY f.price_id) AS n
  FROM crypto_prices f JOIN moved m ON m.coin_key = f.coin_key
  WHERE f.time_key IS NOT NULL
)
SELECT price_id, kept_key AS coin_key, time_key, price_usd, market_cap, volume_24h, price_change_pct_24h, collected_at, snapshot_date
FROM ranked WHERE n = 1
