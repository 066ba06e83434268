-- Per landed file: rows, poll time and lateness in whole seconds.
WITH files AS (
  SELECT source_file, landed_at, count(*) AS rows,
         max(CASE WHEN regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') END) AS collected_at
  FROM market_snapshots GROUP BY source_file, landed_at
)
SELECT source_file, landed_at, rows, collected_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(collected_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM files
