-- High and low maximum-temperature warnings per station name among valid rows.
SELECT city_name,
       count(*) FILTER (WHERE temp_max_c > 40) AS high_warnings,
       count(*) FILTER (WHERE temp_max_c < 15) AS low_warnings
FROM raw_readings
WHERE NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0)
GROUP BY city_name
