-- Raw readings delivered more than once (same ingest_seq).
SELECT ingest_seq, any_value(batch_id) AS batch_id, any_value(city_name) AS city_name,
       any_value(reading_date) AS reading_date, count(*) AS copies
FROM raw_readings
GROUP BY ingest_seq
HAVING count(*) > 1
