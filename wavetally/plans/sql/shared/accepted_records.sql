SELECT * EXCLUDE (reported_at, faults)
FROM cleaned_records
QUALIFY count(faults) OVER (PARTITION BY source, file_id) = 0
