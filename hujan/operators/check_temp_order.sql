-- Raw readings whose minimum exceeds the maximum.
SELECT ingest_seq, batch_id, city_name, reading_date,
       'temp_min_c (' || temp_min_c::VARCHAR || ') > temp_max_c (' || temp_max_c::VARCHAR || ')' AS reason
FROM raw_readings
WHERE temp_min_c > temp_max_c
