-- Violations of required values, unique keys and foreign keys.
WITH nn AS (
  SELECT 'coins' AS t, 'coin_key' AS c, count(*) FILTER (WHERE coin_key IS NULL) AS n FROM coins
  UNION ALL SELECT 'coins', 'coin_id', count(*) FILTER (WHERE coin_id IS NULL) FROM coins
  UNION ALL SELECT 'coins', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM coins
  UNION ALL SELECT 'coins', 'name', count(*) FILTER (WHERE name IS NULL) FROM coins
  UNION ALL SELECT 'time_intervals', 'time_key', count(*) FILTER (WHERE time_key IS NULL) FROM time_intervals
  UNION ALL SELECT 'time_intervals', 'timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM time_intervals
  UNION ALL SELECT 'time_intervals', 'date', count(*) FILTER (WHERE date IS NULL) FROM time_intervals
  UNION ALL SELECT 'time_intervals', 'hour', count(*) FILTER (WHERE hour IS NULL) FROM time_intervals
  UNION ALL SELECT 'time_intervals', 'minute', count(*) FILTER (WHERE minute IS NULL) FROM time_intervals
  UNION ALL SELECT 'time_intervals', 'day', count(*) FILTER (WHERE day IS NULL) FROM time_intervals
  UNION ALL SELECT 'time_intervals', 'month', count(*) FILTER (WHERE month IS NULL) FROM time_intervals
  UNION ALL SELECT 'time_intervals', 'year', count(*) FILTER (WHERE year IS NULL) FROM time_intervals
  UNION ALL SELECT 'crypto_prices', 'price_id', count(*) FILTER (WHERE price_id IS NULL) FROM crypto_prices
  UNION ALL SELECT 'crypto_prices', 'coin_key', count(*) FILTER (WHERE coin_key IS NULL) FROM crypto_prices
  UNION ALL SELECT 'crypto_prices', 'time_key', count(*) FILTER (WHERE time_key IS NULL) FROM crypto_prices
  UNION ALL SELECT 'crypto_prices', 'price_usd', count(*) FILTER (WHERE price_usd IS NULL) FROM crypto_prices
  UNION ALL SELECT 'crypto_prices', 'collected_at', count(*) FILTER (WHERE collected_at IS NULL) FROM crypto_prices
)
SELECT t AS table_name, 'not_null' AS check_name, c AS columns, CAST(NULL AS VARCHAR) AS key_value, n AS rows
FROM nn WHERE n > 0
UNION ALL
SELECT 'coins', 'unique', 'coin_key', CAST(coin_key AS VARCHAR), count(*) FROM coins
WHERE coin_key IS NOT NULL GROUP BY coin_key HAVING count(*) > 1
UNION ALL
SELECT 'coins', 'unique', 'coin_id', coin_id, count(*) FROM coins
WHERE coin_id IS NOT NULL GROUP BY coin_id HAVING count(*) > 1
UNION ALL
SELECT 'time_intervals', 'unique', 'time_key', CAST(time_key AS VARCHAR), count(*) FROM time_intervals
WHERE time_key IS NOT NULL GROUP BY time_key HAVING count(*) > 1
UNION ALL
SELECT 'crypto_prices', 'unique', 'price_id', CAST(price_id AS VARCHAR), count(*) FROM crypto_prices
WHERE price_id IS NOT NULL GROUP BY price_id HAVING count(*) > 1
UNION ALL
SELECT 'crypto_prices', 'unique', 'coin_key,time_key', CAST(coin_key AS VARCHAR) || ',' || CAST(time_key AS VARCHAR),
       count(*) FROM crypto_prices
WHERE coin_key IS NOT NULL AND time_key IS NOT NULL GROUP BY coin_key, time_key HAVING count(*) > 1
UNION ALL
SELECT 'crypto_prices', 'foreign_key', 'coin_key', CAST(coin_key AS VARCHAR), count(*) FROM crypto_prices
WHERE coin_key IS NOT NULL AND coin_key NOT IN (SELECT coin_key FROM coins WHERE coin_key IS NOT NULL)
GROUP BY coin_key
UNION ALL
SELECT 'crypto_prices', 'foreign_key', 'time_key', CAST(time_key AS VARCHAR), count(*) FROM crypto_prices
WHERE time_key IS NOT NULL AND time_key NOT IN (SELECT time_key FROM time_intervals WHERE time_key IS NOT NULL)
GROUP BY time_key
