SELECT file_id, line_no, line, fields,
       row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no
FROM split_lines
WHERE NOT in_preamble AND line <> ''
