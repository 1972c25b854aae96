-- Latest valid raw reading per station name and day.
SELECT city_name, reading_date, ingest_seq, temp_max_c, temp_min_c, temp_mean_c, rainfall_mm
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name, reading_date ORDER BY ingest_seq DESC) AS rn
  FROM raw_readings
  WHERE NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0)
) t
WHERE rn = 1
