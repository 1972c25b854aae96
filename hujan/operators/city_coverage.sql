-- Stored history profile per station.
SELECT c.city_id, c.city_name, coalesce(a.n, 0) AS reading_days, a.first_date, a.last_date,
       coalesce(date_diff('day', a.first_date, a.last_date) + 1 - a.n, 0) AS missing_days
FROM cities c LEFT JOIN (
  SELECT city_id, count(*) AS n, min(reading_date) AS first_date, max(reading_date) AS last_date
  FROM readings GROUP BY city_id
) a ON a.city_id = c.city_id
