SELECT year, position, country, events
FROM (${rank_countries_by_year})
WHERE position <= 5
