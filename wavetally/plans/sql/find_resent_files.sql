WITH contents AS (
    SELECT file_id, count(*) AS records, count(*) FILTER (first_file < file_id) AS seen_records,
           list(line ORDER BY line) AS content
    FROM (SELECT *, min(file_id) OVER (PARTITION BY line) AS first_file FROM data_lines)
    GROUP BY file_id
)
SELECT file_id, coalesce(records, 0) AS records, coalesce(seen_records, 0) AS seen_records, copy_of
FROM (SELECT DISTINCT file_id FROM catalog_lines)
LEFT JOIN (
    SELECT *, nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of FROM contents
) USING (file_id)
