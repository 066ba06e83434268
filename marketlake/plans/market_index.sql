-- Hourly index of the 50 largest assets with a price in this hour and the one before it, weighted by earlier cap.
WITH closes AS (
  SELECT c.coin_id, date_trunc('hour', t.timestamp) AS hour, CAST(f.price_usd AS DOUBLE) AS price, f.market_cap AS cap
  FROM crypto_prices f JOIN coins c USING (coin_key) JOIN time_intervals t USING (time_key)
  WHERE f.price_usd > 0
  QUALIFY row_number() OVER (PARTITION BY c.coin_id, date_trunc('hour', t.timestamp) ORDER BY t.timestamp DESC, f.price_id DESC) = 1
),
hours AS (SELECT hour, lag(hour) OVER (ORDER BY hour) AS before FROM (SELECT DISTINCT hour FROM closes)),
chosen AS (
  SELECT h.hour, CAST(o.cap AS DOUBLE) AS weight, n.price / o.price AS ratio
  FROM hours h JOIN closes o ON o.hour = h.before JOIN closes n ON n.hour = h.hour AND n.coin_id = o.coin_id
  WHERE o.cap > 0
  QUALIFY row_number() OVER (PARTITION BY h.hour ORDER BY o.cap DESC, o.coin_id) <= 50
),
changes AS (SELECT hour, count(*) AS members, sum(weight * ratio) / sum(weight) AS change FROM chosen GROUP BY hour)
SELECT hour, coalesce(members, 0) AS members, 100 * product(coalesce(change, 1)) OVER (ORDER BY hour) AS index_value
FROM hours LEFT JOIN changes USING (hour)
