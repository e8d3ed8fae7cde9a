SELECT country, sum(total_houses_destroyed)::BIGINT AS total_houses_destroyed
FROM damage_chain
GROUP BY country
ORDER BY 2 DESC NULLS LAST, country NULLS FIRST
LIMIT 5
