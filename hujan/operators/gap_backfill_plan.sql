-- One archive request per stored gap of a known station.
SELECT g.city_id, c.city_name, c.latitude, c.longitude,
       strftime(g.gap_start, '%Y-%m-%d') AS start_date, strftime(g.gap_end, '%Y-%m-%d') AS end_date,
       'Asia/Singapore' AS timezone
FROM (
  SELECT city_id, prev + 1 AS gap_start, reading_date - 1 AS gap_end
  FROM (
    SELECT city_id, reading_date, lag(reading_date) OVER (PARTITION BY city_id ORDER BY reading_date) AS prev
    FROM readings
  ) t
  WHERE date_diff('day', prev, reading_date) > 1
) g JOIN cities c ON g.city_id = c.city_id
