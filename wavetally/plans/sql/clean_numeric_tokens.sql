SELECT record_id,
       max(kept) FILTER (field = 'iida_magnitude') AS iida_magnitude,
       max(kept) FILTER (field = 'earthquake_magnitude') AS earthquake_magnitude,
       max(kept) FILTER (field = 'intensity') AS intensity,
       max(kept) FILTER (field = 'max_water_height') AS max_water_height,
       max(kept) FILTER (field = 'total_damage') AS total_damage
FROM (SELECT *, CASE WHEN text <> '' THEN nullif(token, 'null') END AS kept FROM field_readings)
WHERE source = 'records'
GROUP BY record_id
