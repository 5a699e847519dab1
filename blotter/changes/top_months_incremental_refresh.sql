WITH counted AS (
    SELECT day, 'before' AS stage FROM parsed_incidents
    UNION ALL SELECT day, 'after' FROM parsed_incidents ANTI JOIN last_changes USING (dr_no)
    UNION ALL SELECT day, 'after' FROM last_changes JOIN readable_days ON text = date_occ WHERE op <> 'delete')
SELECT *, (row_number() OVER (PARTITION BY year ORDER BY total_after DESC, month DESC))::INT AS ranking
FROM (SELECT year(day)::INT AS year, month(day)::INT AS month,
             count(*) FILTER (stage = 'before') AS total_before, count(*) FILTER (stage = 'after') AS total_after
      FROM counted WHERE day IS NOT NULL GROUP BY ALL)
