-- Top ten gainers and losers of the market's newest minute, formatted for display.
WITH snap AS (
  SELECT c.coin_id, c.name, c.symbol, f.price_usd, f.price_change_pct_24h AS chg,
         CAST(f.market_cap AS DOUBLE) AS cap, CAST(f.price_change_pct_24h AS DOUBLE) AS pct
  FROM crypto_prices f JOIN coins c ON c.coin_key = f.coin_key
  WHERE f.time_key = (SELECT max(time_key) FROM crypto_prices)
),
ranked AS (
  SELECT 'gainer' AS side,
         CAST(row_number() OVER (ORDER BY chg DESC NULLS FIRST, coin_id, price_usd) AS INTEGER) AS position, *
  FROM snap
  UNION ALL
  SELECT 'loser', CAST(row_number() OVER (ORDER BY chg ASC NULLS LAST, coin_id, price_usd) AS INTEGER), *
  FROM snap
)
SELECT side, position, coin_id, name, symbol,
       '$' || format('{:,.2f}', CAST(price_usd AS DOUBLE)) AS price,
       CASE WHEN pct IS NULL THEN NULL
            WHEN side = 'gainer' AND pct >= 0 THEN '+' || format('{:.2f}', pct) || '%'
            ELSE format('{:.2f}', pct) || '%' END AS change,
       CASE WHEN cap IS NULL THEN NULL
            WHEN cap >= 1e12 THEN '$' || format('{:.2f}', cap / 1e12) || 'T'
            WHEN cap >= 1e9 THEN '$' || format('{:.2f}', cap / 1e9) || 'B'
            WHEN cap >= 1e6 THEN '$' || format('{:.2f}', cap / 1e6) || 'M'
            WHEN cap >= 1e3 THEN '$' || format('{:.2f}', cap / 1e3) || 'K'
            ELSE '$' || format('{:.2f}', cap) END AS market_cap
FROM ranked WHERE position <= 10
