SELECT count(*) AS count
FROM stored_locations
