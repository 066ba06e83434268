-- Per reply and snapshot field: asset objects lacking the key or holding null there.
WITH arr AS (
  SELECT payload_id, CAST(body AS JSON) AS j
  FROM market_payloads
  WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
),
items AS (SELECT payload_id, unnest(CAST(j AS JSON[])) AS e FROM arr),
fields AS (
  SELECT unnest(['id', 'symbol', 'name', 'current_price', 'market_cap', 'total_volume',
                 'price_change_percentage_24h', 'last_updated']) AS field
),
checks AS (
  SELECT i.payload_id, f.field,
         NOT json_exists(i.e, '$.' || f.field) AS is_missing,
         json_exists(i.e, '$.' || f.field) AND json_type(i.e, '$.' || f.field) = 'NULL' AS is_null
  FROM items i, fields f
)
SELECT payload_id, field, count(*) FILTER (WHERE is_missing) AS missing, count(*) FILTER (WHERE is_null) AS nulls
FROM checks GROUP BY payload_id, field
HAVING count(*) FILTER (WHERE is_missing) > 0 OR count(*) FILTER (WHERE is_null) > 0
