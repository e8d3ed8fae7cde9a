SELECT file_id, record_no,
       fields[1] AS year,
       fields[2] AS month,
       fields[3] AS day,
       fields[4] AS hour,
       fields[5] AS minute,
       fields[6] AS second,
       fields[7] AS validity_number,
       fields[8] AS cause_code,
       fields[9] AS earthquake_magnitude,
       fields[10] AS deposits_num,
       fields[11] AS country,
       fields[12] AS location,
       fields[13] AS latitude,
       fields[14] AS longitude,
       fields[15] AS max_water_height,
       fields[16] AS runups_num,
       fields[17] AS iida_magnitude,
       fields[18] AS intensity,
       fields[19] AS total_deaths,
       fields[20] AS total_missing,
       fields[21] AS total_missing_desc,
       fields[22] AS total_injuries,
       fields[23] AS total_damage,
       fields[24] AS total_damage_desc,
       fields[25] AS total_houses_destroyed,
       fields[26] AS total_houses_damaged
FROM data_lines
WHERE len(fields) = 26
