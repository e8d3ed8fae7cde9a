SELECT country, sum(total_houses_damaged)::BIGINT AS total_houses_damaged
FROM damage_chain
GROUP BY country
ORDER BY 2 DESC NULLS LAST, country NULLS FIRST
LIMIT 5
