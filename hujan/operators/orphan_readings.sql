-- Stored readings whose station does not exist.
SELECT r.* FROM readings r WHERE NOT EXISTS (SELECT 1 FROM cities c WHERE c.city_id = r.city_id)
