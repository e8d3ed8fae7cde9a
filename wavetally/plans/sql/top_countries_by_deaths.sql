SELECT country, sum(total_deaths)::BIGINT AS total_deaths
FROM damage_chain
GROUP BY country
ORDER BY 2 DESC NULLS LAST, country NULLS FIRST
LIMIT 5
