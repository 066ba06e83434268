-- Every stored fact with asset and poll time, formatted for display.
WITH h AS (
  SELECT c.coin_id, c.name, c.symbol, t.timestamp, CAST(f.price_usd AS DOUBLE) AS px,
         CAST(f.market_cap AS DOUBLE) AS cap, CAST(f.price_change_pct_24h AS DOUBLE) AS pct
  FROM crypto_prices f
  JOIN coins c ON c.coin_key = f.coin_key
  JOIN time_intervals t ON t.time_key = f.time_key
)
SELECT coin_id, name, symbol, timestamp,
       '$' || format('{:,.2f}', px) AS price,
       CASE WHEN cap IS NULL THEN NULL
            WHEN cap >= 1e12 THEN '$' || format('{:.2f}', cap / 1e12) || 'T'
            WHEN cap >= 1e9 THEN '$' || format('{:.2f}', cap / 1e9) || 'B'
            WHEN cap >= 1e6 THEN '$' || format('{:.2f}', cap / 1e6) || 'M'
            WHEN cap >= 1e3 THEN '$' || format('{:.2f}', cap / 1e3) || 'K'
            ELSE '$' || format('{:.2f}', cap) END AS market_cap,
       CASE WHEN pct IS NOT NULL THEN format('{:.2f}', pct) || '%' END AS change
FROM h ORDER BY coin_id, timestamp
