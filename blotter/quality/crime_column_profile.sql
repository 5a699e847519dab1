WITH cells AS (
    SELECT 'crime_archive' AS source, * FROM crime_archive UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'crime_recent', * FROM crime_recent UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT source, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length,
       first(value ORDER BY uses DESC, value) AS top_value, max(uses) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY source, column_name, value) AS uses FROM cells)
GROUP BY source, column_name
