SELECT country,
       ranked[1] AS year_1,
       ranked[2] AS year_2,
       ranked[3] AS year_3,
       ranked[4] AS year_4,
       ranked[5] AS year_5
FROM (
    SELECT country, list(year ORDER BY events DESC, year NULLS FIRST) AS ranked
    FROM (SELECT country, year, count(*) AS events FROM stored_events GROUP BY ALL)
    GROUP BY country
)
