SELECT k + (SELECT coalesce(max(id), 0) FROM stored_events) AS event_id,
       k + (SELECT coalesce(max(id), 0) FROM stored_tsunamis) AS tsunami_id,
       k + (SELECT coalesce(max(id), 0) FROM stored_damages) AS damage_id,
       * EXCLUDE (k, source, file_id, record_id)
FROM (
    SELECT *, row_number() OVER (ORDER BY record_id) AS k
    FROM accepted_records
    WHERE source = 'records'
)
