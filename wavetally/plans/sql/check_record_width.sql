SELECT file_id, line_no, len(fields)::INT AS field_count, line
FROM data_lines
WHERE len(fields) <> 26
