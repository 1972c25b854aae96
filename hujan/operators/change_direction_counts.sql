-- Warming and cooling days per station over all stored history.
SELECT city_name, count(*) FILTER (WHERE temp_change_c > 0) AS warming_days,
       count(*) FILTER (WHERE temp_change_c <= 0) AS cooling_days
FROM (
  SELECT c.city_name, (r.temp_mean_c - lag(r.temp_mean_c) OVER w) AS temp_change_c
  FROM readings r JOIN cities c ON r.city_id = c.city_id
  WINDOW w AS (PARTITION BY r.city_id ORDER BY r.reading_date)
) t
GROUP BY city_name
