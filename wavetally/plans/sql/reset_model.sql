WITH columns AS (
    SELECT 'Event' AS table_name, *, row_number() OVER () AS position,
           (SELECT count(*) FROM stored_events) AS rows_before
    FROM (DESCRIBE stored_events)
    UNION ALL
    SELECT 'Tsunami' AS table_name, *, row_number() OVER () AS position,
           (SELECT count(*) FROM stored_tsunamis) AS rows_before
    FROM (DESCRIBE stored_tsunamis)
    UNION ALL
    SELECT 'Damage' AS table_name, *, row_number() OVER () AS position,
           (SELECT count(*) FROM stored_damages) AS rows_before
    FROM (DESCRIBE stored_damages)
    UNION ALL
    SELECT 'Location' AS table_name, *, row_number() OVER () AS position,
           (SELECT count(*) FROM stored_locations) AS rows_before
    FROM (DESCRIBE stored_locations)
)
SELECT table_name, column_name, position::INT AS position,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        ELSE lower(column_type) END AS data_type,
       rows_before, 0::BIGINT AS rows_after, 1::BIGINT AS next_id
FROM columns
