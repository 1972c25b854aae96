-- Per fetch run: responses, unusable responses, rows, day range and usability.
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
)
SELECT fetch_id, count(*) AS responses, count(*) FILTER (WHERE problem IS NOT NULL) AS bad_responses,
       coalesce(sum(CASE WHEN problem IS NULL THEN json_array_length(j, '$.daily.time') ELSE 0 END), 0)::BIGINT AS raw_rows,
       min(try_strptime(start_date, '%Y-%m-%d'))::DATE AS first_day,
       max(try_strptime(end_date, '%Y-%m-%d'))::DATE AS last_day,
       count(*) FILTER (WHERE problem IS NOT NULL) = 0 AS usable
FROM c GROUP BY fetch_id
