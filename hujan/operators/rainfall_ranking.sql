-- Rainfall totals ranked wettest first, null totals first, ties sharing a rank.
SELECT city_name, total_rainfall_mm, avg_daily_rainfall_mm,
       rank() OVER (ORDER BY total_rainfall_mm DESC NULLS FIRST) AS rainfall_rank
FROM (
  SELECT city_name, total_rainfall_mm,
         CASE WHEN n > 0 THEN ((sign(s) * ((2 * abs(s) + n) // (2 * n)))::DECIMAL(18,0) * 0.1)::DECIMAL(7,1) END
           AS avg_daily_rainfall_mm
  FROM (
    SELECT c.city_name, sum(r.rainfall_mm)::DECIMAL(17,1) AS total_rainfall_mm,
           sum((r.rainfall_mm * 10)::BIGINT) AS s, count(r.rainfall_mm) AS n
    FROM readings r JOIN cities c ON r.city_id = c.city_id
    GROUP BY c.city_name
  ) t
) u
