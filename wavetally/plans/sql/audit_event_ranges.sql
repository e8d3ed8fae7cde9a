WITH parts AS (
    SELECT id, month, day, hour, minute, second, latitude, longitude,
           CASE WHEN month BETWEEN 1 AND 12
                THEN day(last_day(make_date(2000 + coalesce(year, 0) % 400, month, 1)))
                ELSE 31 END AS month_length
    FROM stored_events
)
SELECT id, field, value
FROM parts
UNPIVOT (value FOR field IN (month, day, hour, minute, second, latitude, longitude))
WHERE NOT CASE field WHEN 'month' THEN value BETWEEN 0 AND 12
                     WHEN 'day' THEN value BETWEEN 0 AND month_length
                     WHEN 'hour' THEN value BETWEEN 0 AND 23
                     WHEN 'latitude' THEN abs(value) <= 90
                     WHEN 'longitude' THEN abs(value) <= 180
                     ELSE value BETWEEN 0 AND 59 END
