-- Ten highest 24h changes in the market's newest minute; a NULL change counts as largest.
WITH snap AS (
  SELECT c.coin_id, c.name, c.symbol, f.price_usd, f.price_change_pct_24h, f.market_cap
  FROM crypto_prices f JOIN coins c ON c.coin_key = f.coin_key
  WHERE f.time_key = (SELECT max(time_key) FROM crypto_prices)
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY price_change_pct_24h DESC NULLS FIRST, coin_id, price_usd) AS INTEGER)
         AS position, coin_id, name, symbol, price_usd, price_change_pct_24h, market_cap
  FROM snap
) WHERE position <= 10 ORDER BY position
