WITH closest AS (
    SELECT * FROM point_distances WHERE division IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY distance_miles, division) = 1)
SELECT division,
       CASE WHEN is_located THEN 'usable'
            WHEN lat = 0 AND lon = 0 THEN 'zero'
            WHEN abs(lon) <= 90 AND abs(lat) <= 180 THEN 'swapped'
            ELSE 'out_of_range' END AS position,
       count(*) AS crime_count, avg(distance_miles) AS average_distance
FROM parsed_incidents JOIN closest USING (lat, lon)
GROUP BY ALL
