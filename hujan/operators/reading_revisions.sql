-- Every value the landed feed gave a station's day, and from when until when it held.
WITH a AS (
  SELECT *, (NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0)) AS valid, city_name IN (SELECT city_name FROM cities) AS known,
         (CASE WHEN regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(reading_date, '%Y-%m-%d')::DATE END) IS NOT NULL
         AND try_cast(temp_max_c::VARCHAR AS DECIMAL(4,1)) IS NOT NULL
         AND try_cast(temp_min_c::VARCHAR AS DECIMAL(4,1)) IS NOT NULL
         AND try_cast(temp_mean_c::VARCHAR AS DECIMAL(4,1)) IS NOT NULL
         AND try_cast(rainfall_mm::VARCHAR AS DECIMAL(6,1)) IS NOT NULL AS storable
  FROM raw_readings
), ok AS (
  SELECT batch_id FROM a GROUP BY batch_id
  HAVING count(*) FILTER (WHERE valid AND (NOT known OR NOT storable)) = 0
), writes AS (
  SELECT c.city_id, try_strptime(a.reading_date, '%Y-%m-%d')::DATE AS reading_date, a.ingest_seq, a.landed_at,
         try_cast(a.temp_max_c::VARCHAR AS DECIMAL(4,1)) AS temp_max_c,
         try_cast(a.temp_min_c::VARCHAR AS DECIMAL(4,1)) AS temp_min_c,
         try_cast(a.temp_mean_c::VARCHAR AS DECIMAL(4,1)) AS temp_mean_c,
         try_cast(a.rainfall_mm::VARCHAR AS DECIMAL(6,1)) AS rainfall_mm
  FROM a JOIN cities c ON c.city_name = a.city_name
  WHERE a.valid AND a.batch_id IN (SELECT batch_id FROM ok)
  QUALIFY row_number() OVER (PARTITION BY a.batch_id, a.city_name, a.reading_date ORDER BY a.ingest_seq DESC) = 1
), began AS (
  SELECT * FROM writes
  WINDOW d AS (PARTITION BY city_id, reading_date ORDER BY ingest_seq)
  QUALIFY lag(ingest_seq) OVER d IS NULL
       OR (temp_max_c, temp_min_c, temp_mean_c, rainfall_mm) <> lag((temp_max_c, temp_min_c, temp_mean_c, rainfall_mm)) OVER d
)
SELECT city_id, reading_date, (row_number() OVER d)::INTEGER AS version, temp_max_c, temp_min_c, temp_mean_c, rainfall_mm,
       landed_at AS valid_from, lead(landed_at) OVER d AS valid_to
FROM began
WINDOW d AS (PARTITION BY city_id, reading_date ORDER BY ingest_seq)
