WITH daily AS (
    SELECT rpt_dist_no, day, count(*) AS crimes FROM parsed_incidents
    WHERE rpt_dist_no IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT today.rpt_dist_no, today.day AS occurred_on, today.crimes AS crime_total,
       avg(coalesce(past.crimes, 0)) AS baseline_mean, stddev_pop(coalesce(past.crimes, 0)) AS baseline_stddev
FROM daily AS today CROSS JOIN range(1, 29) AS lags(back)
LEFT JOIN daily AS past ON past.rpt_dist_no = today.rpt_dist_no AND past.day = today.day - back::INT
WHERE today.crimes >= 5
GROUP BY ALL HAVING crime_total > baseline_mean + 3 * baseline_stddev + 1e-9
