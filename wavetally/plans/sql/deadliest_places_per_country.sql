SELECT country,
       row_number() OVER (
           PARTITION BY country ORDER BY total_deaths DESC, location NULLS FIRST)::INT AS position,
       location, total_deaths, deadly_events
FROM (
    SELECT country, location, sum(c.total_deaths)::BIGINT AS total_deaths,
           count(DISTINCT event_id) FILTER (c.total_deaths > 0) AS deadly_events
    FROM damage_chain c
    GROUP BY country, location
)
WHERE total_deaths > 0
QUALIFY position <= 5
