-- Change of temp_mean_c from the station's previous stored reading.
SELECT c.city_name, r.reading_date, r.temp_mean_c,
       lag(r.temp_mean_c) OVER w AS prev_day_temp_c,
       (r.temp_mean_c - lag(r.temp_mean_c) OVER w)::DECIMAL(6,1) AS temp_change_c
FROM readings r JOIN cities c ON r.city_id = c.city_id
WINDOW w AS (PARTITION BY r.city_id ORDER BY r.reading_date)
