-- Stored station id of each valid raw reading by exact name.
SELECT r.ingest_seq, r.city_name, r.reading_date, c.city_id
FROM raw_readings r LEFT JOIN cities c ON r.city_name = c.city_name
WHERE NOT (temp_max_c IS NULL OR isnan(temp_max_c) OR temp_min_c IS NULL OR isnan(temp_min_c) OR temp_mean_c IS NULL OR isnan(temp_mean_c) OR rainfall_mm IS NULL OR isnan(rainfall_mm)) AND NOT (temp_min_c > temp_max_c) AND NOT (rainfall_mm < 0)
