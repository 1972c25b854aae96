-- Rainfall ranking in bar-chart order (rank descending, then name descending).
SELECT row_number() OVER (ORDER BY rainfall_rank DESC, city_name DESC) AS position,
       city_name, total_rainfall_mm, rainfall_rank
FROM (
  SELECT c.city_name, sum(r.rainfall_mm)::DECIMAL(17,1) AS total_rainfall_mm,
         rank() OVER (ORDER BY sum(r.rainfall_mm) DESC NULLS FIRST) AS rainfall_rank
  FROM readings r JOIN cities c ON r.city_id = c.city_id
  GROUP BY c.city_name
) t
