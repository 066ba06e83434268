-- Cap rank of every fact within its minute.
SELECT f.time_key,
       CAST(row_number() OVER (PARTITION BY f.time_key
                               ORDER BY f.market_cap DESC NULLS LAST, c.coin_id, f.price_id) AS BIGINT) AS rank,
       c.coin_id, f.market_cap
FROM crypto_prices f JOIN coins c ON c.coin_key = f.coin_key
