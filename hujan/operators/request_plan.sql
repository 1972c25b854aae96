-- One archive request per configured station entry for an inclusive range.
SELECT entry_no, city_name, latitude, longitude, '{start_date}' AS start_date, '{end_date}' AS end_date,
       'temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum' AS daily,
       'Asia/Singapore' AS timezone
FROM city_list
