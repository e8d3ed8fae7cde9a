SELECT row_number() OVER (ORDER BY file_id, record_id) AS id, * EXCLUDE (source, file_id, record_id)
FROM accepted_records
WHERE source = 'lines'
