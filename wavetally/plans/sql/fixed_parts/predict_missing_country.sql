SELECT id,
       CASE WHEN coalesce(country, '') = '' THEN 'unlabelled'
            WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS role,
       country
FROM placed_events
