WITH RECURSIVE pairs AS (
    SELECT [a.lat, a.lon] AS place, [b.lat, b.lon] AS other, b.crime_count
    FROM incident_locations AS a JOIN incident_locations AS b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
    WHERE 2 * 3958.8 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
              + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 0.1),
cores AS (SELECT place FROM pairs GROUP BY place HAVING sum(crime_count) >= 100),
steps AS (SELECT place, other FROM pairs SEMI JOIN cores USING (place)),
reach(origin, place) AS (
    SELECT place, place FROM cores UNION SELECT origin, other FROM reach JOIN steps USING (place))
SELECT lat, lon, crime_count,
       CASE WHEN [lat, lon] IN (FROM cores) THEN 'core' WHEN name IS NULL THEN 'noise' ELSE 'border' END AS point_role,
       name[1] AS cluster_lat, name[2] AS cluster_lon
FROM incident_locations LEFT JOIN (SELECT place, min(origin) AS name FROM reach GROUP BY place) ON place = [lat, lon]
