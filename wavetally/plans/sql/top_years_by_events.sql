SELECT year, count(*) AS total_tsunamis
FROM stored_events
GROUP BY year
ORDER BY 2 DESC, year NULLS FIRST
LIMIT 5
