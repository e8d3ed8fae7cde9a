SELECT 'Event' AS name, count(*) AS count FROM stored_events
UNION ALL
SELECT 'Tsunami', count(*) FROM stored_tsunamis
UNION ALL
SELECT 'Damage', count(*) FROM stored_damages
