WITH kept AS (
    SELECT area_name, isodow(day) AS weekday, minute // 60 AS hour, on_street FROM parsed_incidents
    WHERE area_name IS NOT NULL AND day IS NOT NULL AND minute IS NOT NULL)
SELECT area_name, weekday::INT AS weekday, hour::INT AS hour, count(on_street) AS total_crimes,
       count(*) FILTER (on_street) AS street_crimes,
       total_crimes / sum(total_crimes) OVER (PARTITION BY area_name) AS week_share
FROM (SELECT DISTINCT area_name FROM kept) CROSS JOIN range(1, 8) AS days(weekday) CROSS JOIN range(24) AS hours(hour)
LEFT JOIN kept USING (area_name, weekday, hour)
GROUP BY area_name, weekday, hour
