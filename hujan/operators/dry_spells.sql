-- Maximal runs of consecutive days with stored rainfall of exactly 0.0, per station.
SELECT city_id, min(reading_date) AS spell_start, max(reading_date) AS spell_end, count(*) AS days
FROM (
  SELECT city_id, reading_date,
         reading_date - CAST(row_number() OVER (PARTITION BY city_id ORDER BY reading_date) AS INTEGER) AS run
  FROM readings WHERE rainfall_mm = 0
) t
GROUP BY city_id, run
