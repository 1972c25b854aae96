-- Runs still running that started more than {hours} hours before {now}.
WITH d AS (SELECT DISTINCT * FROM run_log),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY state_seq DESC) AS rn FROM d
  ) t WHERE rn = 1
)
SELECT l.run_id, s.started_at
FROM last l JOIN (SELECT run_id, max(recorded_at) AS started_at FROM d WHERE state_seq = 1 GROUP BY run_id) s
  ON s.run_id = l.run_id
WHERE l.status = 'running' AND s.started_at < TIMESTAMPTZ '{now}' - INTERVAL {hours} HOUR
