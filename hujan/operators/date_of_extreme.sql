-- Largest value of one measure per station id and the earliest day holding it.
WITH m AS (SELECT city_id, max({measure}) AS mx FROM readings GROUP BY city_id)
SELECT m.city_id, m.mx::DECIMAL(6,1) AS max_value,
       (SELECT min(reading_date) FROM readings r WHERE r.city_id = m.city_id AND r.{measure} = m.mx) AS max_date
FROM m
