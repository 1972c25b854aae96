-- Valid raw readings coerced to stored types with the first storage problem.
SELECT ingest_seq, city_name, d AS reading_date, mx AS temp_max_c, mn AS temp_min_c,
       me AS temp_mean_c, rn AS rainfall_mm,
       CASE WHEN d IS NULL THEN 'invalid reading_date'
            WHEN mx IS NULL THEN 'out of range temp_max_c'
            WHEN mn IS NULL THEN 'out of range temp_min_c'
            WHEN me IS NULL THEN 'out of range temp_mean_c'
            WHEN rn IS NULL THEN 'out of range rainfall_mm' END AS conform_error
FROM (
  SELECT ingest_seq, city_name,
         CASE WHEN regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(reading_date, '%Y-%m-%d')::DATE END AS d,
         try_cast(temp_max_c::VARCHAR AS DECIMAL(4,1)) AS mx,
         try_cast(temp_min_c::VARCHAR AS DECIMAL(4,1)) AS mn,
         try_cast(temp_mean_c::VARCHAR AS DECIMAL(4,1)) AS me,
         try_cast(rainfall_mm::VARCHAR AS DECIMAL(6,1)) AS rn
  FROM raw_readings
  WHERE NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0)
) t
