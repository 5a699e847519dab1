WITH occurrences AS (
    SELECT crm_cd, day, lat, lon, count(*) AS crimes FROM parsed_incidents
    WHERE is_located AND day IS NOT NULL AND crm_cd IS NOT NULL GROUP BY ALL),
looked_back AS (
    SELECT a.*, bool_or(a.lat = b.lat AND a.lon = b.lon) AS same_point,
           min(2 * 3958.8 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))) AS miles
    FROM occurrences AS a CROSS JOIN range(1, 15) AS lags(back)
    LEFT JOIN occurrences AS b ON b.crm_cd = a.crm_cd AND b.day = a.day - back::INT
    GROUP BY ALL)
SELECT year(day)::INT AS year, crm_cd, sum(crimes)::BIGINT AS crime_total,
       sum(if(miles <= 0.25, crimes, 0))::BIGINT AS near_repeats,
       sum(if(same_point, crimes, 0))::BIGINT AS same_point_repeats
FROM looked_back GROUP BY ALL
