SELECT
    source, file_id, record_id, reported_at,
    trunc(max(number) FILTER (field = 'year'))::INT AS year,
    trunc(max(number) FILTER (field = 'month'))::INT AS month,
    trunc(max(number) FILTER (field = 'day'))::INT AS day,
    trunc(max(number) FILTER (field = 'hour'))::INT AS hour,
    trunc(max(number) FILTER (field = 'minute'))::INT AS minute,
    trunc(max(number) FILTER (field = 'second'))::INT AS second,
    max(words) FILTER (field = 'cause_code') AS cause_code,
    max(number) FILTER (field = 'latitude') AS latitude,
    max(number) FILTER (field = 'longitude') AS longitude,
    max(words) FILTER (field = 'country') AS country,
    max(words) FILTER (field = 'location') AS location,
    max(number) FILTER (field = 'iida_magnitude') AS iida_magnitude,
    max(number) FILTER (field = 'earthquake_magnitude') AS earthquake_magnitude,
    max(number) FILTER (field = 'intensity') AS intensity,
    trunc(max(number) FILTER (field = 'runups_num'))::INT AS runups_num,
    trunc(max(number) FILTER (field = 'deposits_num'))::INT AS deposits_num,
    max(number) FILTER (field = 'max_water_height') AS max_water_height,
    trunc(max(number) FILTER (field = 'total_deaths'))::INT AS total_deaths,
    trunc(max(number) FILTER (field = 'total_missing'))::INT AS total_missing,
    max(words) FILTER (field = 'total_missing_desc') AS total_missing_desc,
    trunc(max(number) FILTER (field = 'total_injuries'))::INT AS total_injuries,
    max(number) FILTER (field = 'total_damage') AS total_damage,
    max(words) FILTER (field = 'total_damage_desc') AS total_damage_desc,
    trunc(max(number) FILTER (field = 'total_houses_destroyed'))::INT AS total_houses_destroyed,
    trunc(max(number) FILTER (field = 'total_houses_damaged'))::INT AS total_houses_damaged,
    CASE WHEN width <> 26 THEN 'wrong_width'
         ELSE string_agg(field || ':' || fault, ',' ORDER BY field_no) END AS faults
FROM field_readings
GROUP BY source, file_id, record_id, reported_at, width
