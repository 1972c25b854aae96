-- By a day's age when fetched: answers, incomplete ones, rechecked ones and revised ones.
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
), answers AS (
  SELECT r.city_name, q.requested_at, r.response_id, try_strptime(r.reading_date, '%Y-%m-%d')::DATE AS day,
         [CASE WHEN NOT isnan(temp_max_c) THEN temp_max_c END, CASE WHEN NOT isnan(temp_min_c) THEN temp_min_c END,
          CASE WHEN NOT isnan(temp_mean_c) THEN temp_mean_c END, CASE WHEN NOT isnan(rainfall_mm) THEN rainfall_mm END] AS v
  FROM rows r JOIN archive_responses q ON q.response_id = r.response_id
  WHERE regexp_full_match(r.reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(r.reading_date, '%Y-%m-%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.response_id, r.reading_date ORDER BY r.position DESC) = 1
), f AS (
  SELECT *, (requested_at AT TIME ZONE 'UTC' + INTERVAL 8 HOUR)::DATE - day AS age_days,
         row_number() OVER (PARTITION BY city_name, day ORDER BY requested_at DESC, response_id DESC) > 1 AS rechecked,
         first_value(v) OVER (PARTITION BY city_name, day ORDER BY requested_at DESC, response_id DESC) AS final
  FROM answers
)
SELECT age_days::INTEGER AS age_days, count(*) AS answers, count(*) FILTER (WHERE list_count(v) < 4) AS incomplete,
       count(*) FILTER (WHERE rechecked) AS rechecked, count(*) FILTER (WHERE rechecked AND v IS DISTINCT FROM final) AS revised
FROM f GROUP BY age_days
