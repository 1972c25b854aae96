-- Names in valid raw readings matching no stored station.
SELECT city_name, count(*) AS valid_rows, count(DISTINCT batch_id) AS batches
FROM raw_readings
WHERE NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0) AND city_name NOT IN (SELECT city_name FROM cities)
GROUP BY city_name
