WITH files AS (
    SELECT file_id, count(*) AS records, count(faults) = 0 AS accepted
    FROM cleaned_records
    WHERE source = 'lines'
    GROUP BY file_id
), outcomes AS (
    SELECT file_id, files.records,
           CASE WHEN NOT accepted THEN 'rejected'
                WHEN copy_of IS NOT NULL THEN 'withdrawn' ELSE 'loaded' END AS status,
           if(status = 'loaded', files.records, 0) AS kept,
           sum(files.records) FILTER (accepted) OVER (ORDER BY file_id)::BIGINT AS ids_used
    FROM files
    JOIN (${find_resent_files}) USING (file_id)
)
SELECT file_id, status, records, kept AS events, kept AS tsunamis, kept AS damages,
       if(kept > 0, ids_used - kept + 1, NULL) AS first_id, if(kept > 0, ids_used, NULL) AS last_id
FROM outcomes
