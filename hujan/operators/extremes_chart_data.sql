-- Hottest temperature and wettest day per station as two series in name order.
WITH r AS (
  SELECT r.city_id, c.city_name, r.temp_max_c, r.rainfall_mm
  FROM readings r JOIN cities c ON r.city_id = c.city_id
), m AS (
  SELECT city_name, max(temp_max_c)::DECIMAL(6,1) AS hot, max(rainfall_mm)::DECIMAL(6,1) AS wet
  FROM r GROUP BY city_id, city_name
), s AS (
  SELECT city_name, 'hottest_temp_c' AS series, hot AS value FROM m
  UNION ALL
  SELECT city_name, 'wettest_day_mm' AS series, wet AS value FROM m
)
SELECT row_number() OVER (ORDER BY city_name, series) AS position, city_name, series, value FROM s
