-- Monthly change from the same days a year earlier, over days with readings in both years.
WITH p AS (
  SELECT c.city_id, c.city_name, date_trunc('month', a.reading_date)::DATE AS month,
         a.temp_mean_c - b.temp_mean_c AS temp, a.rainfall_mm - b.rainfall_mm AS rain
  FROM readings a
  JOIN readings b ON b.city_id = a.city_id AND year(b.reading_date) = year(a.reading_date) - 1
   AND month(b.reading_date) = month(a.reading_date) AND day(b.reading_date) = day(a.reading_date)
  JOIN cities c ON c.city_id = a.city_id
)
SELECT city_id, city_name, month, count(temp) AS temp_days,
       -- Tenths of a degree as whole numbers: half away from zero without fractions.
       (sign(sum(temp)) * ((2 * abs(sum(temp) * 10)::BIGINT + count(temp)) // (2 * nullif(count(temp), 0))) / 10)::DECIMAL(6,1) AS temp_change_c,
       count(rain) AS rain_days, sum(rain)::DECIMAL(17,1) AS rainfall_change_mm
FROM p GROUP BY ALL
