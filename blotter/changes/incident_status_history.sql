WITH states AS (
    SELECT dr_no, changed_at, update_id, op = 'delete' AS deleted, if(op = 'delete', NULL, status_desc) AS status_desc
    FROM distinct_changes),
starts AS (
    SELECT *, (deleted, status_desc) IS DISTINCT FROM
              lag((deleted, status_desc)) OVER (PARTITION BY dr_no ORDER BY changed_at, update_id) AS is_start
    FROM states),
versions AS (
    SELECT dr_no, version_no, deleted, status_desc, min(changed_at) AS valid_from, count(*) AS change_count
    FROM (SELECT *, (count_if(is_start) OVER (PARTITION BY dr_no ORDER BY changed_at, update_id))::INT AS version_no
          FROM starts)
    GROUP BY ALL)
SELECT * EXCLUDE (change_count),
       lead(valid_from) OVER (PARTITION BY dr_no ORDER BY version_no) AS valid_to, change_count
FROM versions
