WITH RECURSIVE neighbours AS (
    SELECT a.id, b.id AS other
    FROM placed_events a
    JOIN placed_events b USING (year, month, day)
    WHERE year <> 0 AND month <> 0 AND day <> 0
      AND pow(sin(radians(a.latitude - b.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
          <= pow(sin(50 / 6371 / 2), 2)
), reached(id, origin) AS (
    SELECT id, id FROM stored_events
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (id) WHERE origin < other
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS reports
FROM reached
GROUP BY id
