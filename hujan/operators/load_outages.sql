-- Stretches of days without a successful daily run.
WITH runs AS (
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
), r AS (
  SELECT *, (started_at AT TIME ZONE 'UTC' + INTERVAL 8 HOUR)::DATE - 1 AS day FROM runs WHERE started_at IS NOT NULL
), missed AS (
  SELECT d::DATE AS day, d::DATE - (row_number() OVER (ORDER BY d))::INTEGER AS stretch
  FROM (SELECT unnest(generate_series((SELECT min(day) FROM r), (SELECT max(day) FROM r), INTERVAL 1 DAY)) AS d) c
  WHERE d::DATE NOT IN (SELECT day FROM r WHERE status = 'success')
)
SELECT min(m.day) AS first_day, max(m.day) AS last_day, count(DISTINCT m.day) AS days,
       count(*) FILTER (WHERE r.status = 'failed') AS failed_runs,
       count(*) FILTER (WHERE r.status = 'running') AS unfinished_runs,
       last(r.error_message ORDER BY r.started_at, r.run_id) FILTER (WHERE r.status = 'failed') AS last_error
FROM missed m LEFT JOIN r ON r.day = m.day GROUP BY m.stretch
