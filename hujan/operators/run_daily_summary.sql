-- Load runs per calendar day of their start at UTC+8.
WITH d AS (SELECT DISTINCT * FROM run_log),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY state_seq DESC) AS rn FROM d
  ) t WHERE rn = 1
),
runs AS (
  SELECT l.run_id, l.status, l.rows_loaded,
         (SELECT max(recorded_at) FROM d WHERE d.run_id = l.run_id AND d.state_seq = 1) AS started_at
  FROM last l
)
SELECT (timezone('UTC', started_at) + INTERVAL 8 HOUR)::DATE AS run_day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'success') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'running') AS running,
       coalesce(sum(rows_loaded) FILTER (WHERE status = 'success'), 0)::BIGINT AS rows_loaded
FROM runs WHERE started_at IS NOT NULL
GROUP BY 1
