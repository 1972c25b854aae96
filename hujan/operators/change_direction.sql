-- Day-over-day changes of one station classed warming or cooling.
SELECT reading_date, temp_change_c,
       CASE WHEN temp_change_c > 0 THEN 'warming' ELSE 'cooling' END AS direction
FROM (
  SELECT c.city_name, r.reading_date,
         (r.temp_mean_c - lag(r.temp_mean_c) OVER w)::DECIMAL(6,1) AS temp_change_c
  FROM readings r JOIN cities c ON r.city_id = c.city_id
  WINDOW w AS (PARTITION BY r.city_id ORDER BY r.reading_date)
) t
WHERE city_name = '{city_name}' AND temp_change_c IS NOT NULL
