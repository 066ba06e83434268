-- Runs of failed polls per collector.
WITH ordered AS (
  SELECT collector, fetched_at, payload_id, status,
         row_number() OVER (PARTITION BY collector ORDER BY fetched_at, payload_id)
         - row_number() OVER (PARTITION BY collector, status <> 200 ORDER BY fetched_at, payload_id) AS grp
  FROM market_payloads
)
SELECT collector, min(fetched_at) AS first_failure_at, max(fetched_at) AS last_failure_at,
       count(*) AS failures, count(*) >= 10 AS would_stop
FROM ordered WHERE status <> 200 GROUP BY collector, grp
