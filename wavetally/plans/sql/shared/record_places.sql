SELECT record_id,
       max(token) FILTER (field = 'country') AS country,
       max(token) FILTER (field = 'location') AS location
FROM field_readings
WHERE source = 'records'
GROUP BY record_id
