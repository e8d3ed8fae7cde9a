WITH matched AS (
    SELECT record_id, min(e.id) AS stored_id,
           [year, month, day, minute, second, latitude, longitude] AS numbers,
           [cause_code, country, location] AS labels
    FROM cleaned_records
    LEFT JOIN stored_events e
    USING (year, month, day, minute, second, cause_code, latitude, longitude, country, location)
    WHERE source = 'records' AND faults IS NULL
    GROUP BY ALL
), firsts AS (
    SELECT *, min(record_id) OVER (PARTITION BY numbers, labels) AS first_record
    FROM matched
)
SELECT record_id,
       CASE WHEN stored_id IS NOT NULL THEN 'known'
            WHEN record_id > first_record THEN 'repeat' ELSE 'loaded' END AS status,
       coalesce(stored_id, (SELECT coalesce(max(id), 0) FROM stored_events)
                           + dense_rank() OVER (PARTITION BY stored_id ORDER BY first_record))
           AS event_id
FROM firsts
UNION ALL
SELECT record_id, 'faulty', NULL
FROM cleaned_records
WHERE source = 'records' AND faults IS NOT NULL
