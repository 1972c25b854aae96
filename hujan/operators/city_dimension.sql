-- Stations after syncing the configured list (new ids numbered by name; created_at fixed).
SELECT city_id, city_name, latitude, longitude, created_at FROM cities
UNION ALL
SELECT (SELECT coalesce(max(city_id), 0) FROM cities) + row_number() OVER (ORDER BY city_name) AS city_id,
       city_name, latitude::DECIMAL(9,6), longitude::DECIMAL(9,6), TIMESTAMPTZ '{now}' AS created_at
FROM (
  SELECT city_name, arg_min(latitude, entry_no) AS latitude, arg_min(longitude, entry_no) AS longitude
  FROM city_list GROUP BY city_name
) l
WHERE length(city_name) <= 50 AND city_name NOT IN (SELECT city_name FROM cities)
