WITH cells(report, row_no, row_key, column_name, text_value, number_value) AS (
    SELECT 1, NULL::BIGINT, name, 'count', NULL::VARCHAR, count::DOUBLE
    FROM (${table_row_counts})
    UNION ALL
    SELECT 2, NULL, "YEAR"::VARCHAR, position, coalesce(country, ''), NULL
    FROM (${top_countries_per_year})
    UNPIVOT INCLUDE NULLS (country FOR position IN ("1", "2", "3", "4", "5"))
    UNION ALL
    SELECT 3, NULL, country, position, NULL, year
    FROM (${top_years_per_country})
    UNPIVOT INCLUDE NULLS (year FOR position IN (year_1, year_2, year_3, year_4, year_5))
    UNION ALL
    SELECT 4, row_number() OVER (ORDER BY country NULLS FIRST),
           country, 'damage_avg', NULL, damage_avg
    FROM (${avg_damage_by_country})
    UNION ALL
    SELECT 5, row_number() OVER (ORDER BY total_deaths DESC, country NULLS FIRST),
           country::VARCHAR, 'total_deaths', NULL, total_deaths
    FROM (${top_countries_by_deaths})
    UNION ALL
    SELECT 6, row_number() OVER (ORDER BY total_deaths DESC, year NULLS FIRST),
           year::VARCHAR, 'total_deaths', NULL, total_deaths
    FROM (${top_years_by_deaths})
    UNION ALL
    SELECT 7, row_number() OVER (ORDER BY total_tsunamis DESC, year NULLS FIRST),
           year::VARCHAR, 'total_tsunamis', NULL, total_tsunamis
    FROM (${top_years_by_events})
    UNION ALL
    SELECT 8, row_number() OVER (ORDER BY total_houses_destroyed DESC, country NULLS FIRST),
           country::VARCHAR, 'total_houses_destroyed', NULL, total_houses_destroyed
    FROM (${top_countries_by_houses_destroyed})
    UNION ALL
    SELECT 9, row_number() OVER (ORDER BY total_houses_damaged DESC, country NULLS FIRST),
           country::VARCHAR, 'total_houses_damaged', NULL, total_houses_damaged
    FROM (${top_countries_by_houses_damaged})
    UNION ALL
    SELECT 10, NULL, country, 'avg_height', NULL, avg_height
    FROM (${avg_wave_height_by_country})
)
SELECT * REPLACE (coalesce(row_key, '') AS row_key)
FROM cells
