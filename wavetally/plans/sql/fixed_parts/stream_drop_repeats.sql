SELECT list(record_id) AS record_ids,
       * EXCLUDE (source, file_id, record_id, reported_at, hour, faults)
FROM cleaned_records
WHERE source = 'records' AND faults IS NULL
GROUP BY ALL
