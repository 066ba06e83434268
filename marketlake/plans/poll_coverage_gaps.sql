-- Consecutive stored minutes more than five minutes apart.
WITH ordered AS (
  SELECT time_key, lag(time_key) OVER (ORDER BY timestamp, time_key) AS prev_key FROM time_intervals
),
gaps AS (
  SELECT prev_key AS before_key, time_key AS after_key,
         CAST((epoch(strptime(CAST(time_key AS VARCHAR), '%Y%m%d%H%M'))
               - epoch(strptime(CAST(prev_key AS VARCHAR), '%Y%m%d%H%M'))) / 60 AS BIGINT) AS gap_minutes
  FROM ordered WHERE prev_key IS NOT NULL
)
SELECT before_key, after_key, gap_minutes, CAST(floor(gap_minutes / 5) - 1 AS BIGINT) AS missing_polls
FROM gaps WHERE gap_minutes > 5
