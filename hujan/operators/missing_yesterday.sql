-- Stations without a stored row for as_of - 1.
SELECT city_id, city_name FROM cities
WHERE city_id NOT IN (SELECT city_id FROM readings WHERE reading_date = {as_of} - 1)
