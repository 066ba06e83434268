-- Hourly volatility, deepest fall and correlation with the flagship asset, per asset.
WITH closes AS (
  SELECT c.coin_id, c.name, date_trunc('hour', t.timestamp) AS hour, CAST(f.price_usd AS DOUBLE) AS price
  FROM crypto_prices f JOIN coins c USING (coin_key) JOIN time_intervals t USING (time_key)
  WHERE f.price_usd > 0
  QUALIFY row_number() OVER (PARTITION BY f.coin_key, date_trunc('hour', t.timestamp) ORDER BY t.timestamp DESC, f.price_id DESC) = 1
),
falls AS (
  SELECT coin_id, name, hour, price,
         100 * (1 - price / max(price) OVER (PARTITION BY coin_id ORDER BY hour)) AS fall
  FROM closes
),
hourly AS (
  SELECT f.*, ln(f.price / before.price) AS change
  FROM falls f LEFT JOIN closes before ON before.coin_id = f.coin_id AND before.hour = f.hour - INTERVAL 1 HOUR
),
compared AS (
  SELECT h.*, m.change AS market
  FROM hourly h LEFT JOIN hourly m ON m.coin_id = 'orvantis' AND m.hour = h.hour AND m.change IS NOT NULL AND h.change IS NOT NULL
)
SELECT coin_id, name, count(*) AS hours, stddev_samp(change) AS volatility, max(fall) AS max_drawdown_pct,
       CASE WHEN min(market) < max(market) AND min(change) FILTER (WHERE market IS NOT NULL) < max(change) FILTER (WHERE market IS NOT NULL)
            THEN corr(change, market) END AS correlation
FROM compared GROUP BY coin_id, name
