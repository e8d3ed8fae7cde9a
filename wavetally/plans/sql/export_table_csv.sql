SELECT unnest([true, false]) AS with_header, id AS damage_id, total_deaths AS deaths,
       total_missing AS missing, nullif(total_missing_desc, '') AS missing_note,
       total_injuries AS injuries, total_damage AS cost, nullif(total_damage_desc, '') AS cost_note,
       total_houses_destroyed AS destroyed, total_houses_damaged AS damaged, tsunami_id
FROM stored_damages
