SELECT record_id, file_id, field, fault AS reason, text AS raw_value
FROM field_readings
WHERE source = 'records' AND fault IS NOT NULL
