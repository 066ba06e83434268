-- Assets entering or leaving the stored market list between consecutive stored minutes.
WITH minutes AS (
  SELECT time_key, lag(time_key) OVER (ORDER BY time_key) AS prev_key FROM time_intervals
),
present AS (
  SELECT DISTINCT f.time_key, f.coin_key FROM crypto_prices f
  WHERE f.coin_key IN (SELECT coin_key FROM coins) AND f.time_key IN (SELECT time_key FROM time_intervals)
),
events AS (
  SELECT m.time_key, p.coin_key, 'enter' AS event
  FROM minutes m JOIN present p ON p.time_key = m.time_key
  WHERE m.prev_key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM present q WHERE q.time_key = m.prev_key AND q.coin_key = p.coin_key)
  UNION ALL
  SELECT m.time_key, p.coin_key, 'exit' AS event
  FROM minutes m JOIN present p ON p.time_key = m.prev_key
  WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.time_key = m.time_key AND q.coin_key = p.coin_key)
)
SELECT e.time_key, c.coin_id, e.event FROM events e JOIN coins c ON c.coin_key = e.coin_key
