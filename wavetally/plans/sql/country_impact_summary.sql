WITH figures AS (
    SELECT country, id AS event_id FROM stored_events
    UNION ALL BY NAME
    SELECT country, tsunami_id, max_water_height FROM linked_tsunamis
    UNION ALL BY NAME
    SELECT country, total_deaths AS deaths, total_houses_destroyed, total_houses_damaged,
           total_damage
    FROM damage_chain
)
SELECT country, count(event_id) AS events, count(tsunami_id) AS tsunamis,
       sum(deaths)::BIGINT AS total_deaths,
       sum(total_houses_destroyed)::BIGINT AS total_houses_destroyed,
       sum(total_houses_damaged)::BIGINT AS total_houses_damaged,
       avg(total_damage) AS damage_avg, avg(max_water_height) AS avg_height,
       CASE WHEN count(deaths) > 0
            THEN rank() OVER (ORDER BY sum(deaths) DESC NULLS LAST) END::INT AS deaths_rank
FROM figures
GROUP BY country
