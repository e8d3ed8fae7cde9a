SELECT 'lines' AS source, file_id, line_no AS record_id, NULL::TIMESTAMP AS reported_at, fields
FROM data_lines
UNION ALL
SELECT 'preambles', file_id, line_no, NULL, fields
FROM split_lines
WHERE in_preamble
UNION ALL
SELECT 'records', file_id, record_id, reported_at,
       [year, month, day, hour, minute, second, validity_number, cause_code,
        earthquake_magnitude, deposits_num, country, location, latitude, longitude,
        max_water_height, runups_num, iida_magnitude, intensity, total_deaths, total_missing,
        total_missing_desc, total_injuries, total_damage, total_damage_desc,
        total_houses_destroyed, total_houses_damaged]
FROM catalog_records
