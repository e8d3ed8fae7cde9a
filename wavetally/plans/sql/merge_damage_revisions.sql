WITH winners AS (
    SELECT t.tsunami_id, r.*
    FROM cleaned_records r
    JOIN linked_tsunamis t
    USING (year, month, day, minute, second, cause_code, latitude, longitude, country, location)
    WHERE source = 'records' AND faults IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY t.tsunami_id ORDER BY reported_at DESC NULLS LAST, record_id DESC)
)
SELECT d.id,
       coalesce(w.total_deaths, d.total_deaths) AS total_deaths,
       coalesce(w.total_missing, d.total_missing) AS total_missing,
       coalesce(nullif(w.total_missing_desc, ''), d.total_missing_desc) AS total_missing_desc,
       coalesce(w.total_injuries, d.total_injuries) AS total_injuries,
       coalesce(w.total_damage, d.total_damage) AS total_damage,
       coalesce(nullif(w.total_damage_desc, ''), d.total_damage_desc) AS total_damage_desc,
       coalesce(w.total_houses_destroyed, d.total_houses_destroyed) AS total_houses_destroyed,
       coalesce(w.total_houses_damaged, d.total_houses_damaged) AS total_houses_damaged,
       d.tsunami_id, w.record_id AS revised_by
FROM stored_damages d
LEFT JOIN winners w USING (tsunami_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_damages) + row_number() OVER (ORDER BY tsunami_id),
       total_deaths, total_missing, total_missing_desc, total_injuries, total_damage,
       total_damage_desc, total_houses_destroyed, total_houses_damaged, tsunami_id, record_id
FROM winners
ANTI JOIN stored_damages USING (tsunami_id)
