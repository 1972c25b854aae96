-- Audit outcome the daily load would record for each saved one-day fetch.
WITH b AS (
  SELECT *, regexp_replace(body, '\bNaN\b', '"NaN"', 'g') AS j FROM archive_responses WHERE fetch_id IN (SELECT fetch_id FROM archive_responses GROUP BY fetch_id HAVING bool_and(start_date = end_date))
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
),
per_fetch AS (
  SELECT fetch_id, count(*) FILTER (WHERE problem IS NOT NULL) AS bad FROM c GROUP BY fetch_id
),
flags AS (
  SELECT fetch_id,
         count(*) FILTER (WHERE NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0)) AS valid_rows,
         count(*) FILTER (WHERE (NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0)) AND city_name NOT IN (SELECT city_name FROM cities)) AS unknown_rows,
         count(*) FILTER (WHERE (NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0)) AND NOT ((CASE WHEN regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(reading_date, '%Y-%m-%d')::DATE END) IS NOT NULL
         AND try_cast(temp_max_c::VARCHAR AS DECIMAL(4,1)) IS NOT NULL
         AND try_cast(temp_min_c::VARCHAR AS DECIMAL(4,1)) IS NOT NULL
         AND try_cast(temp_mean_c::VARCHAR AS DECIMAL(4,1)) IS NOT NULL
         AND try_cast(rainfall_mm::VARCHAR AS DECIMAL(6,1)) IS NOT NULL)) AS unstorable_rows
  FROM rows GROUP BY fetch_id
)
SELECT p.fetch_id,
       CASE WHEN p.bad > 0 OR coalesce(f.unknown_rows, 0) > 0 OR coalesce(f.unstorable_rows, 0) > 0
            THEN 'failed' ELSE 'success' END AS status,
       CASE WHEN p.bad > 0 OR coalesce(f.unknown_rows, 0) > 0 OR coalesce(f.unstorable_rows, 0) > 0
            THEN NULL ELSE coalesce(f.valid_rows, 0) END AS rows_loaded,
       CASE WHEN p.bad > 0 THEN 'LoadError: malformed archive response (' || p.bad || ')'
            WHEN coalesce(f.unknown_rows, 0) > 0 THEN 'LoadError: unknown station (' || f.unknown_rows || ')'
            WHEN coalesce(f.unstorable_rows, 0) > 0
              THEN 'LoadError: value cannot be stored (' || f.unstorable_rows || ')' END AS error_message
FROM per_fetch p LEFT JOIN flags f ON f.fetch_id = p.fetch_id
