-- Readings after missing days are filled from the saved archive, at the start of 2027.
WITH b AS (
  SELECT *, regexp_replace(body, '\bNaN\b', '"NaN"', 'g') AS j FROM archive_responses
), c AS (
  SELECT *,
    CASE
      WHEN status_code IS NULL OR status_code <> 200 OR body IS NULL THEN 'http_error'
      WHEN NOT coalesce(json_valid(j), false) OR json_type(j) <> 'OBJECT' THEN 'invalid_json'
      WHEN json_type(j, '$.daily') IS DISTINCT FROM 'OBJECT'
        OR json_type(j, '$.daily.time') IS DISTINCT FROM 'ARRAY' THEN 'missing_daily'
      WHEN json_type(j, '$.daily.temperature_2m_max') IS DISTINCT FROM 'ARRAY'
        OR json_type(j, '$.daily.temperature_2m_min') IS DISTINCT FROM 'ARRAY'
        OR json_type(j, '$.daily.temperature_2m_mean') IS DISTINCT FROM 'ARRAY'
        OR json_type(j, '$.daily.precipitation_sum') IS DISTINCT FROM 'ARRAY' THEN 'missing_array'
      WHEN json_array_length(j, '$.daily.temperature_2m_max') < json_array_length(j, '$.daily.time')
        OR json_array_length(j, '$.daily.temperature_2m_min') < json_array_length(j, '$.daily.time')
        OR json_array_length(j, '$.daily.temperature_2m_mean') < json_array_length(j, '$.daily.time')
        OR json_array_length(j, '$.daily.precipitation_sum') < json_array_length(j, '$.daily.time')
        THEN 'short_array'
    END AS problem
  FROM b
), rows AS (
  SELECT response_id, fetch_id, i::INTEGER AS position, city_name,
         json_extract_string(j, '$.daily.time[' || i || ']') AS reading_date,
         TRY_CAST(json_extract_string(j, '$.daily.temperature_2m_max[' || i || ']') AS DOUBLE) AS temp_max_c,
         TRY_CAST(json_extract_string(j, '$.daily.temperature_2m_min[' || i || ']') AS DOUBLE) AS temp_min_c,
         TRY_CAST(json_extract_string(j, '$.daily.temperature_2m_mean[' || i || ']') AS DOUBLE) AS temp_mean_c,
         TRY_CAST(json_extract_string(j, '$.daily.precipitation_sum[' || i || ']') AS DOUBLE) AS rainfall_mm
  FROM (SELECT *, unnest(range(json_array_length(j, '$.daily.time')::BIGINT)) AS i FROM c WHERE problem IS NULL) x
), v AS (
  SELECT *, city_name IN (SELECT city_name FROM cities) AS known,
         (CASE WHEN regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(reading_date, '%Y-%m-%d')::DATE END) IS NOT NULL
         AND try_cast(temp_max_c::VARCHAR AS DECIMAL(4,1)) IS NOT NULL
         AND try_cast(temp_min_c::VARCHAR AS DECIMAL(4,1)) IS NOT NULL
         AND try_cast(temp_mean_c::VARCHAR AS DECIMAL(4,1)) IS NOT NULL
         AND try_cast(rainfall_mm::VARCHAR AS DECIMAL(6,1)) IS NOT NULL AS storable
  FROM rows WHERE (NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0))
), ok AS (
  SELECT fetch_id, min(requested_at) AS started_at FROM c GROUP BY fetch_id HAVING count(problem) = 0
  EXCEPT ALL SELECT DISTINCT ON (fetch_id) v.fetch_id, (SELECT min(requested_at) FROM c WHERE c.fetch_id = v.fetch_id)
  FROM v WHERE (NOT known OR NOT storable) AND fetch_id IN (SELECT fetch_id FROM c GROUP BY fetch_id HAVING count(problem) = 0)
), latest AS (
  SELECT v.* FROM v JOIN ok ON ok.fetch_id = v.fetch_id
  QUALIFY row_number() OVER (PARTITION BY city_name, reading_date ORDER BY started_at DESC, v.fetch_id DESC, response_id DESC, position DESC) = 1
), w AS (
  SELECT c.city_id, try_strptime(l.reading_date, '%Y-%m-%d')::DATE AS reading_date,
         try_cast(l.temp_max_c::VARCHAR AS DECIMAL(4,1)) AS temp_max_c,
         try_cast(l.temp_min_c::VARCHAR AS DECIMAL(4,1)) AS temp_min_c,
         try_cast(l.temp_mean_c::VARCHAR AS DECIMAL(4,1)) AS temp_mean_c,
         try_cast(l.rainfall_mm::VARCHAR AS DECIMAL(6,1)) AS rainfall_mm,
         TIMESTAMPTZ '2027-01-01 00:00:00+00' AS loaded_at
  FROM latest l JOIN cities c ON c.city_name = l.city_name
)
SELECT * FROM readings
UNION ALL
SELECT w.* FROM w
JOIN (SELECT city_id, min(reading_date) AS a, max(reading_date) AS b FROM readings GROUP BY city_id) s
  ON s.city_id = w.city_id AND w.reading_date > s.a AND w.reading_date < s.b
WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.city_id = w.city_id AND r.reading_date = w.reading_date)
