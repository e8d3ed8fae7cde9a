SELECT if(latitude = 90, 89, floor(latitude))::INT AS cell_lat,
       if(longitude = 180, -180, floor(longitude))::INT AS cell_lon,
       count(DISTINCT e.id) AS events, avg(max_water_height) AS avg_height,
       max(max_water_height) AS max_height, sum(deaths)::BIGINT AS total_deaths
FROM placed_events e
LEFT JOIN stored_tsunamis t ON t.event_id = e.id
LEFT JOIN (SELECT tsunami_id, sum(total_deaths) AS deaths FROM stored_damages GROUP BY ALL) d
    ON d.tsunami_id = t.id
GROUP BY ALL
