-- Provider 24h change beside the change computed from the latest history row at or before 24 hours back.
WITH h AS (
  SELECT f.price_id, f.coin_key, f.time_key, f.price_usd, f.price_change_pct_24h, t.timestamp
  FROM crypto_prices f JOIN time_intervals t ON t.time_key = f.time_key
  WHERE f.coin_key IN (SELECT coin_key FROM coins)
),
based AS (
  SELECT h.*, (
    SELECT arg_max({'ts': b.timestamp, 'p': b.price_usd}, (b.timestamp, b.price_id))
    FROM h b WHERE b.coin_key = h.coin_key AND b.timestamp <= h.timestamp - INTERVAL 24 HOURS
  ) AS base
  FROM h
)
SELECT c.coin_id, x.time_key, x.timestamp, x.price_usd, x.base.ts AS base_timestamp, x.base.p AS base_price_usd,
       CASE WHEN CAST(x.base.p AS DOUBLE) <> 0
            THEN (CAST(x.price_usd AS DOUBLE) - CAST(x.base.p AS DOUBLE)) / CAST(x.base.p AS DOUBLE) * 100 END
         AS computed_change_pct,
       CAST(x.price_change_pct_24h AS DOUBLE) AS provider_change_pct,
       CASE WHEN CAST(x.base.p AS DOUBLE) <> 0
            THEN (CAST(x.price_usd AS DOUBLE) - CAST(x.base.p AS DOUBLE)) / CAST(x.base.p AS DOUBLE) * 100 END
         - CAST(x.price_change_pct_24h AS DOUBLE) AS difference_pct
FROM based x JOIN coins c ON c.coin_key = x.coin_key
WHERE x.base IS NOT NULL
