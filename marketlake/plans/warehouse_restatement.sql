-- Every stored fact, with the measures of the landed row of its asset and minute where there is one.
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
),
candidates AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, tk
      ORDER BY p_collected, p_updated NULLS LAST, p_price, p_cap NULLS LAST, p_vol NULLS LAST, p_chg NULLS LAST
    ) AS rn
    FROM valid
  ) WHERE rn = 1
)
SELECT f.price_id, f.coin_key, f.time_key,
       CASE WHEN c.id IS NULL THEN f.price_usd ELSE c.p_price END AS price_usd,
       CASE WHEN c.id IS NULL THEN f.market_cap ELSE c.p_cap END AS market_cap,
       CASE WHEN c.id IS NULL THEN f.volume_24h ELSE c.p_vol END AS volume_24h,
       CASE WHEN c.id IS NULL THEN f.price_change_pct_24h ELSE c.p_chg END AS price_change_pct_24h,
       f.collected_at, f.snapshot_date
FROM crypto_prices f
LEFT JOIN (SELECT k.coin_key, c.* FROM candidates c JOIN (SELECT DISTINCT coin_key, coin_id FROM coins) k ON k.coin_id = c.id) c
  ON f.coin_key = c.coin_key AND f.time_key = c.tk
