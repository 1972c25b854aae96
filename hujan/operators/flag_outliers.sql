-- Valid raw readings with their maximum-temperature warnings (strict 40 and 15 thresholds).
SELECT ingest_seq, city_name, reading_date, temp_max_c,
       list_filter([
         CASE WHEN temp_max_c > 40 THEN 'unusually high temp_max_c (' || temp_max_c::VARCHAR || ')' END,
         CASE WHEN temp_max_c < 15 THEN 'unusually low temp_max_c (' || temp_max_c::VARCHAR || ')' END
       ], lambda x: x IS NOT NULL) AS warnings
FROM raw_readings
WHERE NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0)
