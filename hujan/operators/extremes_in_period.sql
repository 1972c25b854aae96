-- Extremes per station over readings of [as_of - days, as_of - 1] only.
WITH r AS (
  SELECT r.city_id, c.city_name, r.reading_date, r.temp_max_c, r.rainfall_mm
  FROM readings r JOIN cities c ON r.city_id = c.city_id
  WHERE r.reading_date BETWEEN {as_of} - {days} AND {as_of} - 1
), m AS (
  SELECT city_id, city_name, max(temp_max_c) AS hottest_temp_c, max(rainfall_mm) AS wettest_day_mm
  FROM r GROUP BY city_id, city_name
)
SELECT m.city_name, m.hottest_temp_c,
       (SELECT min(reading_date) FROM r WHERE r.city_id = m.city_id AND r.temp_max_c = m.hottest_temp_c) AS hottest_date,
       m.wettest_day_mm,
       (SELECT min(reading_date) FROM r WHERE r.city_id = m.city_id AND r.rainfall_mm = m.wettest_day_mm) AS wettest_date
FROM m
