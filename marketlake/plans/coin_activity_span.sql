-- Per landed asset: first and last poll, distinct minutes and valid rows.
WITH parsed AS (
  SELECT *,
         TRY_CAST(current_price AS DECIMAL(38,18)) AS p_price,
         TRY_CAST(market_cap AS DECIMAL(38,18)) AS p_cap,
         TRY_CAST(total_volume AS DECIMAL(38,18)) AS p_vol,
         TRY_CAST(price_change_percentage_24h AS DECIMAL(38,18)) AS p_chg,
         CASE WHEN regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') END AS p_collected,
         TRY_CAST(last_updated AS TIMESTAMPTZ) AS p_updated
  FROM market_snapshots
),
valid AS (
  SELECT *, CAST(strftime(p_collected, '%Y%m%d%H%M') AS BIGINT) AS tk
  FROM parsed
  WHERE id IS NOT NULL AND trim(id) <> '' AND symbol IS NOT NULL AND name IS NOT NULL
    AND p_price IS NOT NULL
    AND (market_cap IS NULL OR p_cap IS NOT NULL)
    AND (total_volume IS NULL OR p_vol IS NOT NULL)
    AND (price_change_percentage_24h IS NULL OR p_chg IS NOT NULL)
    AND p_collected IS NOT NULL
)
SELECT id, min(p_collected) AS first_seen, max(p_collected) AS last_seen,
       count(DISTINCT tk) AS minutes, count(*) AS rows
FROM valid GROUP BY id
