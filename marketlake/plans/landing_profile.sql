-- Per landed column: name, type, position, total rows and NULL rows.
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE id IS NULL) AS n1, count(*) FILTER (WHERE symbol IS NULL) AS n2,
         count(*) FILTER (WHERE name IS NULL) AS n3, count(*) FILTER (WHERE current_price IS NULL) AS n4,
         count(*) FILTER (WHERE market_cap IS NULL) AS n5, count(*) FILTER (WHERE total_volume IS NULL) AS n6,
         count(*) FILTER (WHERE price_change_percentage_24h IS NULL) AS n7,
         count(*) FILTER (WHERE last_updated IS NULL) AS n8, count(*) FILTER (WHERE collected_at IS NULL) AS n9,
         count(*) FILTER (WHERE source_file IS NULL) AS n10, count(*) FILTER (WHERE landed_at IS NULL) AS n11
  FROM market_snapshots
)
SELECT column_name, data_type, CAST(position AS INTEGER) AS position, total AS total_rows, null_rows FROM (
  SELECT 'id' AS column_name, 'string' AS data_type, 1 AS position, total, n1 AS null_rows FROM c
  UNION ALL SELECT 'symbol', 'string', 2, total, n2 FROM c
  UNION ALL SELECT 'name', 'string', 3, total, n3 FROM c
  UNION ALL SELECT 'current_price', 'string', 4, total, n4 FROM c
  UNION ALL SELECT 'market_cap', 'string', 5, total, n5 FROM c
  UNION ALL SELECT 'total_volume', 'string', 6, total, n6 FROM c
  UNION ALL SELECT 'price_change_percentage_24h', 'string', 7, total, n7 FROM c
  UNION ALL SELECT 'last_updated', 'string', 8, total, n8 FROM c
  UNION ALL SELECT 'collected_at', 'string', 9, total, n9 FROM c
  UNION ALL SELECT 'source_file', 'string', 10, total, n10 FROM c
  UNION ALL SELECT 'landed_at', 'timestamp', 11, total, n11 FROM c
)
