SELECT field,
       count(*) FILTER (text = '') AS empty_values,
       count(*) FILTER (text <> '') AS filled_values,
       count(DISTINCT nullif(text, '')) AS distinct_values,
       max(length(nullif(text, '')))::INT AS max_length,
       count(fault) AS faults,
       count(*) FILTER (readings.zeroed) AS zeroed
FROM field_rules
LEFT JOIN (SELECT * FROM field_readings WHERE source = 'records') AS readings USING (field)
GROUP BY field
