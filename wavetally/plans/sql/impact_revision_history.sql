WITH sound AS (
    SELECT record_id, reported_at,
           min(record_id) OVER (PARTITION BY year, month, day, minute, second, cause_code,
                                latitude, longitude, country, location) AS event_key,
           struct_pack(total_deaths, total_missing, total_injuries, total_damage,
                       total_houses_destroyed, total_houses_damaged) AS impact
    FROM cleaned_records
    WHERE source = 'records' AND faults IS NULL
), compared AS (
    SELECT *, row_number() OVER in_order AS place,
           impact IS DISTINCT FROM lag(impact) OVER in_order AS opens
    FROM sound
    WINDOW in_order AS (PARTITION BY event_key ORDER BY reported_at NULLS FIRST, record_id)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY event_key ORDER BY place))::INT AS version
    FROM compared
)
SELECT event_key, version, record_id, reported_at AS valid_from,
       lead(reported_at) OVER versions AS valid_to,
       lead(version) OVER versions IS NULL AS is_current, reports, impact.*
FROM (SELECT *, count(*) OVER (PARTITION BY event_key, version) AS reports FROM numbered)
WHERE opens
WINDOW versions AS (PARTITION BY event_key ORDER BY version)
