WITH counts AS (
    SELECT country, year, count(*) AS events
    FROM stored_events
    WHERE year BETWEEN 1900 AND 2025
    GROUP BY ALL
), deaths AS (
    SELECT country, year, sum(total_deaths)::BIGINT AS total_deaths
    FROM damage_chain
    GROUP BY ALL
), series AS (
    SELECT y.country, y.year::INT AS year, coalesce(events, 0) AS events, total_deaths
    FROM (SELECT country, unnest(range(1900, 2026)) AS year
          FROM (SELECT DISTINCT country FROM counts)) y
    LEFT JOIN counts c ON c.country IS NOT DISTINCT FROM y.country AND c.year = y.year
    LEFT JOIN deaths d ON d.country IS NOT DISTINCT FROM y.country AND d.year = y.year
)
SELECT *,
       avg(events) OVER (PARTITION BY country ORDER BY year ROWS 9 PRECEDING) AS moving_events,
       (sum(total_deaths) OVER (PARTITION BY country ORDER BY year))::BIGINT AS deaths_to_date
FROM series
