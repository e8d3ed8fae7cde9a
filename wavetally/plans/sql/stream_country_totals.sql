SELECT country, count(*) AS events, sum(total_deaths)::BIGINT AS total_deaths,
       sum(total_houses_destroyed)::BIGINT AS total_houses_destroyed,
       sum(total_houses_damaged)::BIGINT AS total_houses_damaged,
       avg(total_damage) AS damage_avg, avg(max_water_height) AS avg_height
FROM cleaned_records
WHERE source = 'records' AND faults IS NULL
GROUP BY country
