SELECT tsunami_id,
       CASE WHEN deadly IS NULL THEN 'unlabelled'
            WHEN tsunami_id % 5 = 0 THEN 'test' ELSE 'train' END AS role,
       deadly
FROM (
    SELECT tsunami_id, max(total_deaths) FILTER (total_deaths >= 0) > 0 AS deadly
    FROM linked_tsunamis
    LEFT JOIN stored_damages USING (tsunami_id)
    GROUP BY tsunami_id
)
