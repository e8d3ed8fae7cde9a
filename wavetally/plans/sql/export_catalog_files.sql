WITH relabelled AS (
    SELECT * EXCLUDE (cause_code, country, location),
           lower(regexp_replace(coalesce(COLUMNS('^(cause_code|country|location)$'), ''),
                 '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS '\1'
    FROM stored_events
)
SELECT coalesce(year, 0) AS year, coalesce(month, 0) AS month, coalesce(day, 0) AS day,
       coalesce(minute, 0) AS minute, coalesce(second, 0) AS second,
       if(length(cause_code) > 250, NULL, cause_code) AS cause_code,
       coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
       if(length(country) > 250, NULL, country) AS country,
       if(length(location) > 250, NULL, location) AS location,
       t.* EXCLUDE (id, event_id),
       d.* EXCLUDE (id, tsunami_id) REPLACE (
           coalesce(total_missing_desc, '') AS total_missing_desc,
           coalesce(total_damage_desc, '') AS total_damage_desc)
FROM relabelled e
LEFT JOIN stored_tsunamis t ON t.event_id = e.id
LEFT JOIN stored_damages d ON d.tsunami_id = t.id
