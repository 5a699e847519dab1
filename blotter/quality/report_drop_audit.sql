WITH outcomes AS (
    SELECT source,
           CASE WHEN coalesce(trim(time_occ, E' \t\r\n'), '') = '' THEN 'missing' WHEN clock IS NULL THEN 'unreadable'
                WHEN period IS NULL THEN 'no_period' ELSE 'kept' END AS street_share,
           CASE WHEN coalesce(trim(date_occ, E' \t\r\n'), '') = '' THEN 'missing' WHEN day IS NULL THEN 'unreadable'
                ELSE 'kept' END AS top_months,
           CASE WHEN '' IN (coalesce(trim(lat_text, E' \t\r\n'), ''), coalesce(trim(lon_text, E' \t\r\n'), ''))
                THEN 'missing' WHEN lat IS NULL OR lon IS NULL THEN 'unreadable' ELSE 'kept' END AS nearest_station
    FROM parsed_incidents)
SELECT source, report, outcome, count(*) AS row_count
FROM outcomes UNPIVOT (outcome FOR report IN (street_share, top_months, nearest_station))
GROUP BY ALL
