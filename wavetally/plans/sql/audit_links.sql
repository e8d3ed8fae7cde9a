WITH children AS (
    SELECT 'Tsunami' AS table_name, t.id, t.event_id AS link, e.id AS parent
    FROM stored_tsunamis t LEFT JOIN stored_events e ON e.id = t.event_id
    UNION ALL
    SELECT 'Damage', d.id, d.tsunami_id, t.id
    FROM stored_damages d LEFT JOIN stored_tsunamis t ON t.id = d.tsunami_id
), parents AS (
    SELECT 'Event' AS table_name, e.id, count(t.id) AS children
    FROM stored_events e LEFT JOIN stored_tsunamis t ON t.event_id = e.id
    GROUP BY e.id
    UNION ALL
    SELECT 'Tsunami', t.id, count(d.id)
    FROM stored_tsunamis t LEFT JOIN stored_damages d ON d.tsunami_id = t.id
    GROUP BY t.id
)
SELECT table_name, id, if(children = 0, 'no_child', 'many_children') AS problem, children
FROM parents
WHERE children <> 1
UNION ALL
SELECT table_name, id, if(link IS NULL, 'null_link', 'dangling_link'), NULL
FROM children
WHERE parent IS NULL
