-- Stored readings named by their station (inner join).
SELECT r.city_id, c.city_name, r.reading_date, r.temp_max_c, r.temp_min_c, r.temp_mean_c,
       r.rainfall_mm, r.loaded_at
FROM readings r JOIN cities c ON r.city_id = c.city_id
