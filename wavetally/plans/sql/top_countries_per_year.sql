SELECT year AS "YEAR",
       ranked[1] AS "1",
       ranked[2] AS "2",
       ranked[3] AS "3",
       ranked[4] AS "4",
       ranked[5] AS "5"
FROM (
    SELECT year, list(country ORDER BY events DESC, country NULLS FIRST) AS ranked
    FROM (SELECT year, country, count(*) AS events FROM stored_events GROUP BY ALL)
    GROUP BY year
)
