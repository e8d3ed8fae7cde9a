SELECT year, country, events,
       row_number() OVER (PARTITION BY year ORDER BY events DESC, country NULLS FIRST)::INT
           AS position,
       events / sum(events) OVER (PARTITION BY year) AS share
FROM (SELECT year, country, count(*) AS events FROM stored_events GROUP BY ALL)
