-- Raw readings per first failing rule, plus the valid ones.
SELECT rule, count(*) AS rows
FROM (
  SELECT CASE
      WHEN temp_max_c IS NULL OR isnan(temp_max_c) THEN 'missing temp_max_c'
      WHEN temp_min_c IS NULL OR isnan(temp_min_c) THEN 'missing temp_min_c'
      WHEN temp_mean_c IS NULL OR isnan(temp_mean_c) THEN 'missing temp_mean_c'
      WHEN rainfall_mm IS NULL OR isnan(rainfall_mm) THEN 'missing rainfall_mm'
      WHEN temp_min_c > temp_max_c THEN 'min above max'
      WHEN rainfall_mm < 0 THEN 'negative rainfall'
      ELSE 'valid' END AS rule
  FROM raw_readings
) r
GROUP BY rule
