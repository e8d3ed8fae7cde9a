SELECT year, sum(total_deaths)::BIGINT AS total_deaths
FROM damage_chain
GROUP BY year
ORDER BY 2 DESC NULLS LAST, year NULLS FIRST
LIMIT 5
