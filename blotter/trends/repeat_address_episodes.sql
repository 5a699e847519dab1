WITH gaps AS (
    SELECT address_key, day, day - lag(day) OVER (PARTITION BY address_key ORDER BY day) AS gap
    FROM parsed_incidents WHERE address_key IS NOT NULL AND day IS NOT NULL)
SELECT address_key, min(day) AS first_day, max(day) AS last_day, count(*) AS crime_count,
       count(DISTINCT day) AS active_days
FROM (SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY address_key ORDER BY day) AS episode FROM gaps)
GROUP BY address_key, episode HAVING count(*) >= 3
