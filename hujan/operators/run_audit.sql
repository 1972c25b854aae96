-- One current row per load run from the append-only run log.
WITH d AS (SELECT DISTINCT * FROM run_log),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY state_seq DESC) AS rn FROM d
  ) t WHERE rn = 1
)
SELECT l.run_id,
       (SELECT max(recorded_at) FROM d WHERE d.run_id = l.run_id AND d.state_seq = 1) AS started_at,
       CASE WHEN l.status <> 'running' THEN l.recorded_at END AS finished_at,
       l.status, l.rows_loaded, l.error_message
FROM last l
