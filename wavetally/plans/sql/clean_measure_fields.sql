SELECT record_id, iida_magnitude, earthquake_magnitude, intensity, runups_num, deposits_num,
       max_water_height, total_deaths, total_missing, total_missing_desc, total_injuries,
       total_damage, total_damage_desc, total_houses_destroyed, total_houses_damaged,
       counted.faults
FROM cleaned_records
JOIN (
    SELECT source, record_id, count(fault)::INT AS faults
    FROM field_readings
    WHERE source = 'records' AND kind = 'measure'
    GROUP BY ALL
) AS counted USING (source, record_id)
