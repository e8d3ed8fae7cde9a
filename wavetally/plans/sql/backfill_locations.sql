WITH seen AS (
    SELECT coalesce(country, '') AS country, coalesce(location, '') AS location,
           min(id) AS first_event, count(*) AS events
    FROM stored_events
    GROUP BY ALL
), places AS (
    SELECT country, location, first_event, events, min(id) AS known_id
    FROM seen
    LEFT JOIN stored_locations USING (country, location)
    GROUP BY ALL
)
SELECT id AS location_id, l.country, l.location, false AS added, coalesce(events, 0) AS events
FROM stored_locations l
LEFT JOIN places ON known_id = id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_locations)
           + row_number() OVER (ORDER BY first_event),
       country, location, true, events
FROM places
WHERE known_id IS NULL
