WITH peaks AS (
    SELECT e.id, country, year, max(max_water_height) AS peak
    FROM stored_events e
    LEFT JOIN stored_tsunamis t ON t.event_id = e.id
    WHERE year BETWEEN 1900 AND 2025
    GROUP BY ALL
)
SELECT country, height, count(*) FILTER (peak >= height) AS events,
       count(DISTINCT year) FILTER (peak >= height) AS years_hit,
       126 / nullif(years_hit, 0) AS return_period
FROM (SELECT *, unnest([1, 2, 5, 10]) AS height FROM peaks)
GROUP BY country, height
