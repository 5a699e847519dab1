WITH files AS (
    SELECT fields, count(*) FILTER (line_no <> 1 AND line_text <> '') OVER (PARTITION BY file_name) AS lines
    FROM split_lines QUALIFY line_no = 1 AND fields IS NOT NULL)
SELECT column_name, count(*) FILTER (list_contains(fields, column_name)) AS files_with,
       count(*) FILTER (NOT list_contains(fields, column_name)) AS files_without,
       sum(if(list_contains(fields, column_name), 0, lines))::BIGINT AS lines_without
FROM files, (SELECT DISTINCT unnest(fields) AS column_name FROM files)
WHERE column_name <> '' GROUP BY column_name
