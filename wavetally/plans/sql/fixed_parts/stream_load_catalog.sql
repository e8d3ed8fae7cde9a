SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY record_id) AS record_no,
       * EXCLUDE (source, file_id, record_id)
FROM accepted_records
WHERE source = 'lines'
