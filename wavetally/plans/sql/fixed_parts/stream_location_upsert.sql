SELECT country, location, count(DISTINCT record_id) AS records, min(id) AS known_id
FROM record_places
LEFT JOIN stored_locations USING (country, location)
WHERE length(country) <= 250 AND length(location) <= 250
GROUP BY country, location
