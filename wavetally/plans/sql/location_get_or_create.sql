WITH places AS (
    SELECT country, location, min(record_id) AS first_record, min(id) AS known_id
    FROM record_places
    LEFT JOIN stored_locations USING (country, location)
    WHERE length(country) <= 250 AND length(location) <= 250
    GROUP BY ALL
), numbered AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM stored_locations)
              + row_number() OVER (PARTITION BY known_id ORDER BY first_record) AS new_id
    FROM places
)
SELECT record_id, country, location, coalesce(known_id, new_id) AS location_id,
       coalesce(known_id IS NULL AND record_id = first_record, false) AS created
FROM record_places
LEFT JOIN numbered USING (country, location)
