WITH gone_events AS (
    SELECT id FROM stored_events
    QUALIFY id > min(id) OVER (PARTITION BY
        year, month, day, minute, second, cause_code, latitude, longitude, country, location)
), gone_tsunamis AS (
    SELECT id FROM stored_tsunamis WHERE event_id IN (SELECT id FROM gone_events)
)
SELECT 'Event' AS table_name, id, NULL::BIGINT AS parent_id
FROM stored_events ANTI JOIN gone_events USING (id)
UNION ALL
SELECT 'Tsunami', id, event_id FROM stored_tsunamis ANTI JOIN gone_tsunamis USING (id)
UNION ALL
SELECT 'Damage', d.id, tsunami_id
FROM stored_damages d ANTI JOIN gone_tsunamis gone ON gone.id = d.tsunami_id
