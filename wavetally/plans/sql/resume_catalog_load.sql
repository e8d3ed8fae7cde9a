WITH files AS (
    SELECT file_id, count(*) AS records, if(count(faults) = 0, count(*), 0) AS loaded
    FROM cleaned_records
    WHERE source = 'records'
    GROUP BY file_id
), ranges AS (
    SELECT *, CASE WHEN loaded > 0 THEN sum(loaded) OVER (ORDER BY file_id) END::BIGINT AS last_id
    FROM files
)
SELECT file_id, if(loaded > 0, 'loaded', 'rejected') AS status, records,
       loaded AS events, loaded AS tsunamis, loaded AS damages,
       last_id - loaded + 1 AS first_id, last_id
FROM ranges
