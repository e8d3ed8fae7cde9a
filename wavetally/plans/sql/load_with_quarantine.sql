SELECT file_id, record_id AS line_no,
       CASE WHEN faults IS NULL
            THEN row_number() OVER (PARTITION BY faults ORDER BY file_id, record_id) END AS id,
       faults
FROM cleaned_records
WHERE source = 'lines'
