-- Assets whose newest row is older than the market's newest minute.
WITH last AS (SELECT coin_key, max(time_key) AS last_time_key FROM crypto_prices GROUP BY coin_key),
newest AS (SELECT max(time_key) AS k FROM crypto_prices)
SELECT c.coin_id, c.name, l.last_time_key,
       CAST((epoch(strptime(CAST(n.k AS VARCHAR), '%Y%m%d%H%M'))
             - epoch(strptime(CAST(l.last_time_key AS VARCHAR), '%Y%m%d%H%M'))) / 60 AS BIGINT) AS minutes_behind
FROM last l JOIN coins c ON c.coin_key = l.coin_key, newest n
WHERE l.last_time_key < n.k
