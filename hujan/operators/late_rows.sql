-- Valid raw readings landing more than 7 days after their day (landing day at UTC+8).
SELECT * FROM (
  SELECT ingest_seq, batch_id, city_name,
         CASE WHEN regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(reading_date, '%Y-%m-%d')::DATE END AS reading_date,
         landed_at,
         date_diff('day',
           CASE WHEN regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(reading_date, '%Y-%m-%d')::DATE END,
           (timezone('UTC', landed_at) + INTERVAL 8 HOUR)::DATE)::INTEGER AS days_late
  FROM raw_readings
  WHERE NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0)
) t
WHERE days_late > 7
