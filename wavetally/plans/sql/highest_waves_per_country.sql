SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY max_water_height DESC, tsunami_id)::INT
           AS position,
       tsunami_id, event_id, year, location, max_water_height,
       (SELECT sum(total_deaths) FROM stored_damages d WHERE d.tsunami_id = t.tsunami_id)::BIGINT
           AS total_deaths
FROM linked_tsunamis t
WHERE max_water_height IS NOT NULL
QUALIFY position <= 5
