WITH impact AS (
    SELECT e.id, cause_code, (floor(nullif(year, 0) / 100) * 100)::BIGINT AS century,
           total_deaths, total_damage
    FROM stored_events e
    LEFT JOIN stored_tsunamis t ON t.event_id = e.id
    LEFT JOIN stored_damages d ON d.tsunami_id = t.id
)
SELECT ['cause_century', 'cause', 'century', 'all'][grouping(cause_code, century) + 1] AS level,
       cause_code, century, count(DISTINCT id) AS events,
       sum(total_deaths)::BIGINT AS total_deaths, sum(total_damage) AS total_damage
FROM impact
GROUP BY CUBE (cause_code, century)
HAVING events > 0
