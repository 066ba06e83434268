-- Per day and asset: the newest price among rows landed by then, and among all rows polled by then.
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
priced AS (
  SELECT id, p_price, p_collected, CAST(p_collected AS DATE) AS polled, CAST(landed_at AS DATE) AS landed
  FROM valid
),
days AS (
  SELECT CAST(unnest(generate_series(min(landed), max(landed), INTERVAL 1 DAY)) AS DATE) AS day FROM priced
),
-- Only the newest price of each asset, poll day and landing day can be a result.
daily AS (
  SELECT * FROM priced
  QUALIFY row_number() OVER (PARTITION BY id, polled, landed ORDER BY p_collected DESC, p_price) = 1
)
SELECT d.day, r.id AS coin_id,
       first(r.p_price ORDER BY r.p_collected DESC, r.p_price) FILTER (r.landed <= d.day) AS known_price_usd,
       max(r.p_collected) FILTER (r.landed <= d.day) AS known_collected_at,
       first(r.p_price ORDER BY r.p_collected DESC, r.p_price) AS final_price_usd
FROM days d JOIN daily r ON r.polled <= d.day
GROUP BY d.day, r.id
