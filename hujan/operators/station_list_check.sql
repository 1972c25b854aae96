-- Names on which the configured station list and the stations table differ.
WITH e AS (
  SELECT l.city_name, l.entry_no, c.city_id IS NULL AS missing,
         try_cast(l.latitude::VARCHAR AS DECIMAL(9,6)) IS DISTINCT FROM c.latitude
         OR try_cast(l.longitude::VARCHAR AS DECIMAL(9,6)) IS DISTINCT FROM c.longitude AS apart
  FROM city_list l LEFT JOIN cities c ON c.city_name = l.city_name
)
SELECT city_name, CASE WHEN missing THEN 'not stored' ELSE 'coordinates differ' END AS problem,
       list(entry_no ORDER BY entry_no) AS entry_nos
FROM e WHERE missing OR apart GROUP BY city_name, missing
UNION ALL
SELECT city_name, 'not listed', [] FROM cities WHERE city_name NOT IN (SELECT city_name FROM city_list)
