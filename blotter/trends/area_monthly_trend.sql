WITH counts AS (
    SELECT area_name, date_trunc('month', day) AS first_day, count(*) AS crimes FROM parsed_incidents
    WHERE area_name IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT area_name, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM counts GROUP BY area_name)
SELECT area_name, year(first_day)::INT AS year, month(first_day)::INT AS month, coalesce(crimes, 0) AS crime_total,
       (sum(crime_total) OVER (in_time ROWS 11 PRECEDING))::BIGINT AS trailing_total,
       lag(crime_total, 12) OVER in_time AS total_year_before,
       100 * (crime_total - total_year_before) / nullif(total_year_before, 0) AS change_pct
FROM calendar LEFT JOIN counts USING (area_name, first_day)
WINDOW in_time AS (PARTITION BY area_name ORDER BY first_day)
