-- Per landed batch: counts and whether it loads whole.
WITH a AS (
  SELECT batch_id, landed_at, city_name, reading_date,
         (NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0)) AS valid,
         city_name IN (SELECT city_name FROM cities) AS known,
         (CASE WHEN regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN try_strptime(reading_date, '%Y-%m-%d')::DATE END) IS NOT NULL
         AND try_cast(temp_max_c::VARCHAR AS DECIMAL(4,1)) IS NOT NULL
         AND try_cast(temp_min_c::VARCHAR AS DECIMAL(4,1)) IS NOT NULL
         AND try_cast(temp_mean_c::VARCHAR AS DECIMAL(4,1)) IS NOT NULL
         AND try_cast(rainfall_mm::VARCHAR AS DECIMAL(6,1)) IS NOT NULL AS storable
  FROM raw_readings
), b AS (
  SELECT batch_id, max(landed_at) AS landed_at, count(*) AS raw_rows,
         count(*) FILTER (WHERE valid) AS valid_rows,
         count(*) FILTER (WHERE valid AND NOT known) AS unknown_rows,
         count(*) FILTER (WHERE valid AND NOT storable) AS unstorable_rows,
         count(DISTINCT (city_name, reading_date)) FILTER (WHERE valid) AS keys
  FROM a GROUP BY batch_id
)
SELECT batch_id, landed_at, raw_rows, valid_rows, unknown_rows, unstorable_rows,
       CASE WHEN unknown_rows + unstorable_rows > 0 THEN 'failed' ELSE 'success' END AS outcome,
       CASE WHEN unknown_rows + unstorable_rows > 0 THEN 0 ELSE keys END AS keys_written
FROM b
