-- Per station and month: readings, mean daily mean, hottest day, rain total and rainy days.
SELECT c.city_name, strftime(r.reading_date, '%Y-%m') AS month, count(*) AS reading_days,
       CASE WHEN count(r.temp_mean_c) > 0 THEN
         ((sign(sum((r.temp_mean_c * 10)::BIGINT)) * ((2 * abs(sum((r.temp_mean_c * 10)::BIGINT)) + count(r.temp_mean_c))
           // (2 * count(r.temp_mean_c))))::DECIMAL(18,0) * 0.1)::DECIMAL(5,1) END AS mean_temp_c,
       max(r.temp_max_c) AS hottest_temp_c,
       sum(r.rainfall_mm)::DECIMAL(17,1) AS total_rainfall_mm,
       count(*) FILTER (WHERE r.rainfall_mm > 0) AS rainy_days
FROM readings r JOIN cities c ON r.city_id = c.city_id
GROUP BY c.city_id, c.city_name, strftime(r.reading_date, '%Y-%m')
