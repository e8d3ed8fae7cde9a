SELECT tsunami_id,
       CASE WHEN height IS NULL THEN 'unlabelled'
            WHEN tsunami_id % 5 = 0 THEN 'test' ELSE 'train' END AS role,
       height
FROM (SELECT *, if(max_water_height > 0, max_water_height, NULL) AS height FROM linked_tsunamis)
