WITH RECURSIVE spellings AS (
    SELECT country, location, count(*) AS events
    FROM stored_events
    WHERE country <> '' AND location <> ''
    GROUP BY ALL
), close AS (
    -- Slices count characters, whereas levenshtein would count bytes.
    SELECT country, a.location, b.location AS other
    FROM spellings a
    JOIN spellings b USING (country)
    WHERE abs(length(a.location) - length(b.location)) <= 1
      AND list_bool_or([
          a.location[:same] = b.location[:same]
          AND (a.location[same + 2:] IN (b.location[same + 1:], b.location[same + 2:])
               OR a.location[same + 1:] = b.location[same + 2:])
          FOR same IN range(length(a.location) + 1)])
), reached(country, origin, location) AS (
    SELECT country, location, location FROM spellings
    UNION
    SELECT country, origin, other FROM reached JOIN close USING (country, location)
)
SELECT country, origin AS location, max(s.events) FILTER (s.location = origin) AS events,
       first(s.location ORDER BY s.events DESC, s.location) AS preferred,
       sum(s.events)::BIGINT AS group_events
FROM reached
JOIN spellings s USING (country, location)
GROUP BY country, origin
