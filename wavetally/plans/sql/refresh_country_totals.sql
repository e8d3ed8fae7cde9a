WITH figures AS (
    SELECT country, id AS event_id FROM stored_events
    UNION ALL BY NAME
    SELECT country, max_water_height FROM linked_tsunamis
    UNION ALL BY NAME
    SELECT country, total_deaths, total_houses_destroyed, total_houses_damaged, total_damage
    FROM damage_chain
    UNION ALL BY NAME
    SELECT * FROM accepted_records WHERE source = 'records'
)
SELECT country, count(event_id) + count(record_id) AS events, count(record_id) AS new_events,
       sum(total_deaths)::BIGINT AS total_deaths,
       sum(total_houses_destroyed)::BIGINT AS total_houses_destroyed,
       sum(total_houses_damaged)::BIGINT AS total_houses_damaged,
       avg(total_damage) AS damage_avg, avg(max_water_height) AS avg_height
FROM figures
GROUP BY country
