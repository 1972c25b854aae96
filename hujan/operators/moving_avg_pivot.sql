-- Long form of the moving-average pivot: (ISO day, station, average) for the 4 longest histories.
WITH top AS (
  SELECT c.city_name FROM readings r JOIN cities c ON r.city_id = c.city_id
  GROUP BY c.city_name ORDER BY count(*) DESC, c.city_name LIMIT 4
)
SELECT strftime(reading_date, '%Y-%m-%d') AS reading_date, city_name, temp_7day_avg_c FROM (
  SELECT c.city_name, r.reading_date,
         CASE WHEN n > 0 THEN ((sign(s) * ((2 * abs(s) + n) // (2 * n)))::DECIMAL(6,0) * 0.1)::DECIMAL(5,1) END
           AS temp_7day_avg_c
  FROM (
    SELECT r.city_id, r.reading_date,
           sum((r.temp_mean_c * 10)::BIGINT) OVER w AS s, count(r.temp_mean_c) OVER w AS n
    FROM readings r
    WINDOW w AS (PARTITION BY r.city_id ORDER BY r.reading_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
  ) r JOIN cities c ON r.city_id = c.city_id
) t
WHERE city_name IN (SELECT city_name FROM top)
