SELECT country, avg(total_damage) AS damage_avg
FROM damage_chain
GROUP BY country
ORDER BY country NULLS FIRST
