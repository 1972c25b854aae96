-- Rows breaking key, uniqueness, not-null and name-length rules.
SELECT 'cities' AS table_name, 'primary key' AS rule, coalesce(city_id::VARCHAR, 'null') AS key_text, count(*) AS rows
FROM cities GROUP BY city_id HAVING city_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'cities', 'unique name', coalesce(city_name, 'null'), count(*)
FROM cities GROUP BY city_name HAVING city_name IS NULL OR count(*) > 1
UNION ALL
SELECT 'cities', 'not null', coalesce(city_id::VARCHAR, 'null'), count(*)
FROM cities WHERE latitude IS NULL OR longitude IS NULL OR created_at IS NULL GROUP BY city_id
UNION ALL
SELECT 'cities', 'name length', coalesce(city_id::VARCHAR, 'null'), count(*)
FROM cities WHERE length(city_name) > 50 GROUP BY city_id
UNION ALL
SELECT 'readings', 'primary key',
       coalesce(city_id::VARCHAR, 'null') || '|' || coalesce(strftime(reading_date, '%Y-%m-%d'), 'null'), count(*)
FROM readings GROUP BY city_id, reading_date
HAVING city_id IS NULL OR reading_date IS NULL OR count(*) > 1
UNION ALL
SELECT 'readings', 'not null',
       coalesce(city_id::VARCHAR, 'null') || '|' || coalesce(strftime(reading_date, '%Y-%m-%d'), 'null'), count(*)
FROM readings WHERE loaded_at IS NULL GROUP BY city_id, reading_date
