-- One line per warning of a valid raw reading.
SELECT ingest_seq,
       'WARNING: ' || city_name || ' ' || reading_date || ': ' ||
       CASE WHEN temp_max_c > 40 THEN 'unusually high temp_max_c (' || temp_max_c::VARCHAR || ')'
            ELSE 'unusually low temp_max_c (' || temp_max_c::VARCHAR || ')' END AS line
FROM raw_readings
WHERE NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0) AND (temp_max_c > 40 OR temp_max_c < 15)
