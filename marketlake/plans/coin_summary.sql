-- Per asset: values of its last history row (NULLs kept) and its number of history rows.
WITH history AS (
  SELECT f.coin_key, f.price_id, f.price_usd, f.price_change_pct_24h, f.market_cap, t.timestamp
  FROM crypto_prices f JOIN time_intervals t ON t.time_key = f.time_key
),
per_coin AS (
  SELECT coin_key,
         arg_max({'p': price_usd, 'c': price_change_pct_24h, 'm': market_cap}, (timestamp, price_id)) AS last,
         count(*) AS data_points
  FROM history GROUP BY coin_key
)
SELECT c.coin_id, c.name, p.last.p AS price_usd, p.last.c AS price_change_pct_24h, p.last.m AS market_cap,
       p.data_points
FROM per_coin p JOIN coins c ON c.coin_key = p.coin_key
