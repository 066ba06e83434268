-- Symbols held by more than one stored asset.
SELECT symbol, count(*) AS coin_count, list_sort(list(coin_id)) AS coin_ids
FROM coins WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1
