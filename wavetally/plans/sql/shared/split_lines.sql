SELECT file_id, line_no, line, place <= 2 AS in_preamble,
       [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || unmarked, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place,
             if(place = 1 AND starts_with(line, chr(65279)), line[2:], line) AS unmarked
      FROM catalog_lines)
