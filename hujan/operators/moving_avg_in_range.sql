-- Moving averages of readings in [from_date, to_date], computed over full history.
SELECT * FROM (
  SELECT city_name, reading_date, temp_mean_c,
         CASE WHEN n > 0 THEN ((sign(s) * ((2 * abs(s) + n) // (2 * n)))::DECIMAL(6,0) * 0.1)::DECIMAL(5,1) END
           AS temp_7day_avg_c
  FROM (
    SELECT c.city_name, r.reading_date, r.temp_mean_c,
           sum((r.temp_mean_c * 10)::BIGINT) OVER w AS s, count(r.temp_mean_c) OVER w AS n
    FROM readings r JOIN cities c ON r.city_id = c.city_id
    WINDOW w AS (PARTITION BY r.city_id ORDER BY r.reading_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
  ) t
) u
WHERE reading_date BETWEEN {from_date} AND {to_date}
