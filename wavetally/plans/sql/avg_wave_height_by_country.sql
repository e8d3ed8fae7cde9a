SELECT country, avg(max_water_height) AS avg_height
FROM linked_tsunamis
GROUP BY country
ORDER BY avg_height DESC NULLS LAST, country NULLS FIRST
