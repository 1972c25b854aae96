-- Raw readings with negative rainfall.
SELECT ingest_seq, batch_id, city_name, reading_date,
       'negative rainfall_mm (' || rainfall_mm::VARCHAR || ')' AS reason
FROM raw_readings
WHERE rainfall_mm < 0
