-- Runs of missing days inside each station's stored history.
SELECT city_id, prev + 1 AS gap_start, reading_date - 1 AS gap_end,
       (date_diff('day', prev, reading_date) - 1)::INTEGER AS missing_days
FROM (
  SELECT city_id, reading_date, lag(reading_date) OVER (PARTITION BY city_id ORDER BY reading_date) AS prev
  FROM readings
) t
WHERE date_diff('day', prev, reading_date) > 1
