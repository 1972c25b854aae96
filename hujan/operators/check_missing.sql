-- Raw readings with a missing measure, naming the first one.
SELECT ingest_seq, batch_id, city_name, reading_date, reason FROM (
  SELECT *, CASE
      WHEN temp_max_c IS NULL OR isnan(temp_max_c) THEN 'missing value for temp_max_c'
      WHEN temp_min_c IS NULL OR isnan(temp_min_c) THEN 'missing value for temp_min_c'
      WHEN temp_mean_c IS NULL OR isnan(temp_mean_c) THEN 'missing value for temp_mean_c'
      WHEN rainfall_mm IS NULL OR isnan(rainfall_mm) THEN 'missing value for rainfall_mm' END AS reason
  FROM raw_readings) t
WHERE reason IS NOT NULL
