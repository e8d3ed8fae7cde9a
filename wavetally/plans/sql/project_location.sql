SELECT record_id, country, location
FROM record_places
