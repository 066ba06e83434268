-- Each asset's last known market cap per hour, the total of all assets and the share in it.
WITH last AS (
  SELECT c.coin_id, c.name, date_trunc('hour', t.timestamp) AS hour, f.market_cap
  FROM crypto_prices f JOIN coins c USING (coin_key) JOIN time_intervals t USING (time_key)
  WHERE f.market_cap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f.coin_key, date_trunc('hour', t.timestamp) ORDER BY t.timestamp DESC, f.price_id DESC) = 1
),
totals AS (SELECT hour, CAST(sum(market_cap) AS DOUBLE) AS total_market_cap FROM last GROUP BY hour)
SELECT coin_id, name, hour, market_cap, total_market_cap,
       CASE WHEN total_market_cap <> 0 THEN 100 * CAST(market_cap AS DOUBLE) / total_market_cap END AS share_pct
FROM last JOIN totals USING (hour)
