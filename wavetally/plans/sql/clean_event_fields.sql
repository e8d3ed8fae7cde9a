SELECT record_id, year, month, day, hour, minute, second, cause_code, latitude, longitude,
       country, location
FROM cleaned_records
WHERE source = 'records'
