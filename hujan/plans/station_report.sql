-- Latest trend, rainfall rank and records of each station after the landed feed is loaded.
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
), latest AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY city_name, reading_date ORDER BY ingest_seq DESC) AS rn
    FROM a WHERE valid AND batch_id IN (SELECT batch_id FROM ok)
  ) t WHERE rn = 1
), w AS (
  SELECT c.city_id, try_strptime(l.reading_date, '%Y-%m-%d')::DATE AS reading_date,
         try_cast(l.temp_max_c::VARCHAR AS DECIMAL(4,1)) AS temp_max_c,
         try_cast(l.temp_min_c::VARCHAR AS DECIMAL(4,1)) AS temp_min_c,
         try_cast(l.temp_mean_c::VARCHAR AS DECIMAL(4,1)) AS temp_mean_c,
         try_cast(l.rainfall_mm::VARCHAR AS DECIMAL(6,1)) AS rainfall_mm
  FROM latest l JOIN cities c ON c.city_name = l.city_name
), stored AS (
  SELECT city_id, reading_date, temp_max_c, temp_mean_c, rainfall_mm FROM readings r
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.city_id = r.city_id AND w.reading_date = r.reading_date)
  UNION ALL SELECT city_id, reading_date, temp_max_c, temp_mean_c, rainfall_mm FROM w
), n AS (
  SELECT s.*, c.city_name, row_number() OVER (PARTITION BY s.city_id ORDER BY reading_date DESC) AS back
  FROM stored s JOIN cities c ON c.city_id = s.city_id
), g AS (
  SELECT city_id, city_name, max(reading_date) AS last_date,
         sum(temp_mean_c * 10) FILTER (WHERE back <= 7)::BIGINT AS tenths, count(temp_mean_c) FILTER (WHERE back <= 7) AS days,
         max(temp_mean_c) FILTER (WHERE back = 1) - max(temp_mean_c) FILTER (WHERE back = 2) AS temp_change_c,
         sum(rainfall_mm) AS total_rainfall_mm, max(temp_max_c) AS hottest_temp_c, max(rainfall_mm) AS wettest_day_mm
  FROM n GROUP BY city_id, city_name
)
SELECT city_id, city_name, last_date,
       (sign(tenths) * ((2 * abs(tenths) + days) // (2 * nullif(days, 0))) / 10)::DECIMAL(5,1) AS temp_7day_avg_c, temp_change_c, total_rainfall_mm,
       rank() OVER (ORDER BY total_rainfall_mm DESC NULLS FIRST) AS rainfall_rank, hottest_temp_c,
       (SELECT min(reading_date) FROM n WHERE n.city_id = g.city_id AND n.temp_max_c = g.hottest_temp_c) AS hottest_date, wettest_day_mm,
       (SELECT min(reading_date) FROM n WHERE n.city_id = g.city_id AND n.rainfall_mm = g.wettest_day_mm) AS wettest_date
FROM g
