-- Every distinct landed row once, from its first landing, with the day of its poll.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id, symbol, name, current_price, market_cap, total_volume, price_change_percentage_24h, last_updated, collected_at
    ORDER BY landed_at NULLS FIRST, source_file NULLS FIRST) AS n
  FROM market_snapshots
)
SELECT id, symbol, name, current_price, market_cap, total_volume, price_change_percentage_24h, last_updated, collected_at, source_file, landed_at,
       CASE WHEN regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') AS DATE) END AS archive_date
FROM ranked WHERE n = 1
