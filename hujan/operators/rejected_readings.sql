-- Rejected raw readings as a record plus the reason.
SELECT {'ingest_seq': ingest_seq, 'batch_id': batch_id, 'landed_at': landed_at, 'city_name': city_name,
        'reading_date': reading_date, 'temp_max_c': temp_max_c, 'temp_min_c': temp_min_c,
        'temp_mean_c': temp_mean_c, 'rainfall_mm': rainfall_mm} AS record,
       reason
FROM (
  SELECT *,
    CASE
      WHEN temp_max_c IS NULL OR isnan(temp_max_c) THEN 'missing value for temp_max_c'
      WHEN temp_min_c IS NULL OR isnan(temp_min_c) THEN 'missing value for temp_min_c'
      WHEN temp_mean_c IS NULL OR isnan(temp_mean_c) THEN 'missing value for temp_mean_c'
      WHEN rainfall_mm IS NULL OR isnan(rainfall_mm) THEN 'missing value for rainfall_mm'
      WHEN temp_min_c > temp_max_c
        THEN 'temp_min_c (' || temp_min_c::VARCHAR || ') > temp_max_c (' || temp_max_c::VARCHAR || ')'
      WHEN rainfall_mm < 0 THEN 'negative rainfall_mm (' || rainfall_mm::VARCHAR || ')'
    END AS reason
  FROM raw_readings
) v
WHERE reason IS NOT NULL
