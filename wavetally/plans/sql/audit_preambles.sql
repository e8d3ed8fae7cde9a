SELECT file_id, record_id AS line_no, year, country, location, total_deaths
FROM cleaned_records
WHERE source = 'preambles' AND faults IS NULL AND year <> 0
