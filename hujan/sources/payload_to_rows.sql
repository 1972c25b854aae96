-- One raw reading per time element of each well-formed archive response.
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
)
SELECT * FROM rows
